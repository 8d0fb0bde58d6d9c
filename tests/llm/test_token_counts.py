import os

import pytest
from rows import documents
from tokenizers import Tokenizer

from geoweave.llm.token_counts import count_tokens, split_safely, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None,
    "",
    " ",
    "word",
    "two  words \n\n and\tmore   ",
    "it's 12 o'clock, isn't it?  Yes <|endoftext|> no<|endoftext|>",
    "Größe naïve 漢字 かな  x   y 🙂🙂 \x00\x1f",
    "a" * 5000,
    "many words, a1 b_ 2c\n" * 3000,
    "word",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("part_chars", [1, 10, 1 << 16])
def test_parts_add_up_to_the_whole(name, part_chars):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    texts = [t or "" for t in TEXTS]
    assert all("".join(split_safely(t, part_chars)) == t for t in texts)
    whole = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert count_tokens(texts, tokenizer, part_chars, batch_bytes=1000).tolist() == whole


def test_counts_of_documents(spark):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    found = with_token_counts(documents(spark, TEXTS), file)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, found.collect())) == expected
    assert with_token_counts(documents(spark, []), file).count() == 0
