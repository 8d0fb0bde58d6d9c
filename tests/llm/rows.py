"""Small document tables that the tests make up."""

DOCS = "doc_id long, text string, lang string, fingerprint string, score string"


def documents(spark, texts):
    """Documents with ids from 0, and with columns whose names operators use themselves."""
    rows = [(i, t, "en", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def passage(start, words):
    """Distinct made-up words, so that equal passages are equal on purpose only."""
    return " ".join(f"w{i}x" for i in range(start, start + words))
