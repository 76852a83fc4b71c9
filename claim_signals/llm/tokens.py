"""Token ids of whole texts, with a memory of words already encoded."""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np

#: Parts of texts that are remembered, older ones included, and the longest that is: together well under 100 MB.
MEMORY = 300_000
LONGEST = 48
#: Stands between words that are encoded in one go.
MARK = "~"
TOGETHER = 500
#: Words of several texts that are split before the new ones among them are encoded.
AHEAD = 100_000
#: Punctuation between the last letter of a word and white space.
_STOP = re.compile(r"[!-/:-@[-^`{-~](?<=[^\W\d_].)[!-/:-@[-^`{-~]*(?=\s)")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


@functools.lru_cache(maxsize=1)
def _encoder(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    read = lambda letter: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))[0][0]
    letters = {code: read(chr(code)) for code in range(256) if _LATIN.fullmatch(chr(code))}
    return tokenizer, letters, {"": b""}, {}


def _word_ids(tokenizer, letters: dict[int, str], words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids. Words of Latin letters go straight to the tokenizer's model, each letter as the model reads it."""
    model, other = tokenizer.model, []
    for word in words:
        if _LATIN.fullmatch(word):
            ids = [t.id for t in model.tokenize(word.translate(letters))]
            yield word, struct.pack(f"<{len(ids)}I", *ids)
        else:
            other.append(word)
    for i in range(0, len(other), TOGETHER):
        yield from zip(other[i : i + TOGETHER], _joined_ids(tokenizer, other[i : i + TOGETHER]))


def _joined_ids(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word. All are encoded as one text and cut apart at the marks between
    them, which costs a third less than one by one; where a word has a mark of its own, that is the way."""
    encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    mark, ids = encode(MARK), encode(f" {MARK} ".join(words))
    cuts = np.flatnonzero(ids == mark[0])
    if len(mark) != 1 or len(cuts) != len(words) - 1:
        return [encode(word).tobytes() for word in words]
    raw, cuts = ids.tobytes(), (4 * cuts).tolist()
    return [raw[start:end] for start, end in zip([0, *(c + 4 for c in cuts)], [*cuts, len(raw)])]


def encode(texts: list[str | None], path: str, end_id: int | None = None) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers, then ``end_id`` if given.

    ``path`` names a tokenizer that drops white space and never joins what
    white space separates, nor words with the punctuation behind them, such as one
    with word ends: a text's ids are then those of its parts between these, so
    that a part seen before is looked up. Texts that
    write out a special token are encoded as ordinary text. Null counts as empty.
    """
    tokenizer, letters, known, older = _encoder(path)
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
    found, split, ahead = [], [], 0

    def look_up() -> None:
        if new := list({x for parts in split for x in parts if x not in known}):
            if len(known) + len(new) > MEMORY // 2:  # parts that are not met again until the next time are forgotten
                older.clear()
                older.update(known)
                known.clear()
                new = list({x for parts in split for x in parts})
            known.update((x, older[x]) for x in new if x in older)
            known.update(_word_ids(tokenizer, letters, [x for x in new if x not in older]))
        found.extend(b"".join(map(known.__getitem__, parts)) + end for parts in split)
        for x in new:
            if len(x) > LONGEST:
                del known[x]

    for text in texts:
        split.append(_STOP.sub(r" \g<0>", text or "").replace("\n", " ").split(" "))
        ahead += len(split[-1])
        if ahead > AHEAD:
            look_up()
            split, ahead = [], 0
    look_up()
    return found
