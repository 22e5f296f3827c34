"""Token ids of many texts, with each distinct word encoded once.

No token of the vocabularies in use reaches across a space between two
characters that aren't white space, so a text's ids are those of its pieces
between such spaces, in order.  Words repeat a lot; encoding the distinct ones
of a few megabytes and gathering the rest is many times faster than encoding
every text, with the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesflow.llm.batches import buffers

REMEMBERED = 400_000
SPACE = re.compile(r"(?<=\S) (?=\S)")
# A control character that texts hardly have parts the words that are encoded in one call.
BREAK = " \x01"
JOINED_WORDS = 64


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The definition in file ``name`` of ``folder`` (default: the environment
    variable TOKENIZER_DIR), read once so that executors don't need the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts with a tokenizer definition.  Special tokens in a text are
    ordinary text.  The ids of the first 400,000 distinct words stay in memory
    (about 80 MB)."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.break_ids = self._ids([BREAK])[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers in native order.

        Words after a space are encoded many at a time, each followed by a
        break, which costs less than a call for each.  The others, and all if
        the breaks can't be told apart in the result, are encoded one by one.
        """
        out: list[bytes | None] = [None] * len(words)
        joined = []
        if len(self.break_ids):
            joined = [k for k, word in enumerate(words) if len(word) > 1 and " " + word.strip() == word and BREAK[1] not in word]
        if joined:
            runs = [joined[k : k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)]
            ids = np.concatenate(self._ids([BREAK.join([*(words[k] for k in run), ""]) for run in runs]))
            after = np.flatnonzero(ids == self.break_ids[-1]) + 1
            if len(after) == len(joined):
                data, starts, ends = ids.tobytes(), np.append(0, after[:-1]), after - len(self.break_ids)
                for k, start, end in zip(joined, (4 * starts).tolist(), (4 * ends).tolist()):
                    out[k] = data[start:end]
        rest = [k for k, ids in enumerate(out) if ids is None]
        for k, ids in zip(rest, self._ids([words[k] for k in rest])):
            out[k] = ids.tobytes()
        return out

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self._encode_words([words[k] for k in new])):
            found[k] = ids
        self.known.update((words[k], found[k]) for k in new[: max(0, REMEMBERED - len(self.known))])
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (a large_binary array without nulls), each text
        followed by ``end_id``, and where each text starts and the last ends."""
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        strings = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
        pieces = pc.split_pattern(strings, " ")
        words = pieces.flatten().dictionary_encode()
        trimmed = pc.utf8_trim_whitespace(words.dictionary)
        if pc.any(pc.or_(pc.not_equal(trimmed, words.dictionary), pc.equal(trimmed, ""))).as_py():
            pieces = pa.array([SPACE.split(t) for t in strings.to_pylist()], pa.large_list(pa.large_string()))
            words = pieces.flatten().dictionary_encode()
        index = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]).astype(np.int64)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        first = np.zeros(len(index), bool)
        first[bounds[:-1]] = True
        index[first] += len(distinct)
        seen = np.zeros(2 * len(distinct), bool)
        seen[index] = True
        used = np.flatnonzero(seen)
        place = np.cumsum(seen) - 1
        after, start = used[used < len(distinct)], used[used >= len(distinct)] - len(distinct)
        ids = self._look_up([" " + distinct[i] for i in after.tolist()] + [distinct[i] for i in start.tolist()])
        ids.append(np.array([end_id], np.uint32).tobytes())
        order = np.insert(place[index], bounds[1:], len(used))
        data, at = buffers(pa.array(ids, pa.large_binary()).take(pa.array(order)))
        return data.view(np.uint32), at[bounds + np.arange(len(bounds))] // 4


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder for ``spec``, kept for the later tasks of a Python worker."""
    return Encoder(spec)
