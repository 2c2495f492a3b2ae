"""The memory of word ids keeps what it was given and forgets only what it learned."""

import numpy as np

from wayfold.llm import id_memory


def test_given_words_survive_forgetting(monkeypatch):
    monkeypatch.setattr(id_memory, "REMEMBERED", 10)
    given = np.arange(20, dtype=np.uint64)[::-1]
    memory = id_memory.IdMemory(given, np.repeat(given, 2).astype(np.int32), np.full(20, 2))
    asked = []

    def encode(words):
        def run(at):
            asked.extend(words[at].tolist())
            return words[at].astype(np.int32), np.ones(len(at), np.int64)

        return run

    for start in range(100, 200, 7):
        words = np.r_[np.arange(start, start + 7), 3, 19, 3].astype(np.uint64)
        ids, sizes = memory.ids_of(words, encode(words))
        assert ids.tolist() == [*range(start, start + 7), 3, 3, 19, 19, 3, 3]
        assert sizes.tolist() == [1] * 7 + [2] * 3
        assert len(memory.known) <= 20 + 10 + 7
    assert min(asked) >= 100
