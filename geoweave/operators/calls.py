"""Calls to outside services that end in time, whatever the service does."""

from __future__ import annotations

import multiprocessing
from collections.abc import Callable
from typing import Any


class NoAnswer(Exception):
    """A call took longer than it may."""


class CallFailed(Exception):
    """A call raised an error, or its process died."""


def _serve(pipe: Any, callers_end: Any, factory: Callable[[], Callable]) -> None:
    # Only then does this process end with the one that made it.
    callers_end.close()
    try:
        function = factory()
    except BaseException as error:
        pipe.send((False, repr(error)))
        return
    pipe.send((True, None))
    try:
        while arguments := pipe.recv():
            try:
                pipe.send((True, function(*arguments)))
            except Exception as error:
                pipe.send((False, repr(error)))
    except EOFError:
        pass
    finally:
        if callable(close := getattr(function, "close", None)):
            close()


class TimedCalls:
    """Calls of a function that live in a process of their own, one at a time.

    A call that is late is ended together with its process, and the next call gets a
    new one. So never more than one call runs, and none holds up those after it.
    ``factory`` makes the function, once in each process; an error there is raised here.
    """

    def __init__(self, factory: Callable[[], Callable]):
        self.factory = factory
        self.process = self.pipe = None

    def _start(self) -> None:
        # A forked process needs no import of what is running, and can take any function.
        context = multiprocessing.get_context("fork")
        self.pipe, end = context.Pipe()
        self.process = context.Process(target=_serve, args=(end, self.pipe, self.factory), daemon=True)
        self.process.start()
        end.close()
        ready, error = self.pipe.recv()
        if not ready:
            self._end()
            raise RuntimeError(f"the service can't be called: {error}")

    def _end(self) -> None:
        self.process.kill()
        self.process.join()
        self.pipe.close()
        self.process = None

    def call(self, *arguments: Any, timeout: float) -> Any:
        """The function's answer; NoAnswer after ``timeout`` seconds, CallFailed for an error."""
        if not self.process:
            self._start()
        try:
            self.pipe.send(arguments)
            if not self.pipe.poll(timeout):
                self._end()
                raise NoAnswer
            good, answer = self.pipe.recv()
        except (EOFError, OSError) as error:
            self._end()
            raise CallFailed("the process of the call died") from error
        if not good:
            raise CallFailed(answer)
        return answer

    def close(self, patience: float = 5.0) -> None:
        """Let the function close what it holds, and end its process."""
        if self.process:
            try:
                self.pipe.send(None)
                self.process.join(patience)
            except OSError:
                pass
            self._end()
