"""Byte-level BPE by prefix tables.

Merging byte pairs by rank gives every prefix of a byte string one encoding,
and that encoding is the prefix's last token after the encoding of what
precedes it. A table of the last tokens therefore encodes the string and all
its prefixes: appended bytes only add entries, and an edit changes entries
from its place on until they agree with the old ones again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillflow.llm.vocabulary import SPLIT, read_ranks, tokenizer_file

CACHED_PARTS = 1 << 20
SHARED_BYTES = 64
NEVER = 1 << 62
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


class BytePairs:
    """Which tokens may follow each other when byte pairs are merged by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The two tokens merged last into each one; tokens that merging never makes are left out.
        self.halves = {rank: halves for token, rank in ranks.items() if (halves := self._halves(token))}
        self.made = {token: rank for token, rank in ranks.items() if len(token) == 1 or rank in self.halves}
        self.follows: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            due = min(merged)
            if due == NEVER:
                return None
            at = merged.index(due)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens encode to these two tokens.

        Takes the tokens apart again, the one merged later first. The pair is
        wrong if the pieces that met at the border at some time had a merge
        that was due before the next one inside either token.
        """
        find, tokens, halves, due = self.ranks.get, self.tokens, self.halves.get, NEVER
        while find(tokens[left] + tokens[right], NEVER) >= due:
            of_left, of_right = halves(left), halves(right)
            if of_right and (not of_left or right >= left):
                due, right = right + 1, of_right[0]  # the border lies further left, so it wins a tie
            elif of_left:
                due, left = left, of_left[1]
            else:
                return True
        return False

    def extend(self, data: bytes, last: list[int], settled: Callable[[int], bool] | None = None) -> None:
        """Append to ``last`` the last token of each prefix of ``data`` that it lacks, or until ``settled`` at one.

        Entry 0 stands for the empty prefix.
        """
        find, follows, longest = self.made.get, self.follows, self.longest
        for end in range(len(last), len(data) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                token = find(data[begin:end])
                if token is None:
                    continue
                if begin:
                    pair = (last[begin], token)
                    if pair not in follows:
                        follows[pair] = self.may_follow(*pair)
                    if not follows[pair]:
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")
            if settled and settled(end):
                break


class Prefixes:
    """The encodings of a byte string and of all its prefixes, kept through appends and edits."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.pairs.extend(self.data, self.last)

    def replace(self, begin: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of the bytes from ``begin`` to ``end``; returns how many entries were computed anew."""
        old, shift, same = self.last, len(new) - (end - begin), 0
        self.data = self.data[:begin] + new + self.data[end:]
        self.last = old[: begin + 1]

        def settled(at: int) -> bool:
            # An entry depends on as many earlier ones as the longest token has bytes.
            nonlocal same
            same = same + 1 if at > begin + len(new) and self.last[at] == old[at - shift] else 0
            return same >= self.pairs.longest

        self.pairs.extend(self.data, self.last, settled)
        done = len(self.last) - begin - 1
        self.last += old[len(self.last) - shift :]
        return done

    def encode(self, end: int | None = None) -> list[int]:
        """The tokens of the first ``end`` bytes, or of all."""
        at, out = len(self.data) if end is None else end, []
        while at:
            out.append(self.last[at])
            at -= len(self.pairs.tokens[self.last[at]])
        return out[::-1]


class PartCache(dict):
    """The ids of each part of a text as little-endian 32-bit integers, encoded when first asked for.

    The parts share one prefix table, so a word costs only the bytes in which
    it differs from the words before it.
    """

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs
        self.known = {b"": -1}

    def __missing__(self, part: str) -> bytes:
        data = part.encode()
        whole = self.pairs.ranks.get(data)
        if whole is not None:
            ids = [whole]
        elif len(data) > SHARED_BYTES:
            ids = Prefixes(self.pairs, data).encode()
        else:
            ids = self._encode(data)
        if len(self) >= CACHED_PARTS:
            self.clear()
        self[part] = out = b"".join([i.to_bytes(4, "little") for i in ids])
        return out

    def _encode(self, data: bytes) -> list[int]:
        known, tokens = self.known, self.pairs.tokens
        if len(known) >= CACHED_PARTS:
            known.clear()
            known[b""] = -1
        at = len(data)
        while data[:at] not in known:
            at -= 1
        last = [known[data[:k]] for k in range(at + 1)]
        self.pairs.extend(data, last)
        for k in range(at + 1, len(last)):
            known[data[:k]] = last[k]
        out, at = [], len(data)
        while at:
            out.append(last[at])
            at -= len(tokens[last[at]])
        return out[::-1]


class Coder:
    """Encodes whole texts, part by part as the vocabulary's pattern splits them, and decodes ids."""

    def __init__(self, pairs: BytePairs):
        self.cache = PartCache(pairs)
        self.tokens = pairs.tokens
        # In texts of ASCII and Latin letters the classes are short lists, which the standard library matches faster.
        blank = r"\t-\r "
        latin = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{blank}{LATIN}0-9]").replace(r"\p{L}", f"[{LATIN}]").replace(r"\p{N}", "[0-9]")
        self.plain = re.compile(f"[\0-\x7f{LATIN}]*")
        self.split_plain = re.compile(latin.replace(r"\s", f"[{blank}]").replace(r"\S", f"[^{blank}]"))
        self.split = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        split = self.split_plain if self.plain.fullmatch(text) else self.split
        return b"".join(map(self.cache.__getitem__, split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", ranks_path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again: (id, n_tokens, ids_sha256, decoded_sha256), and ``ids`` with ``keep_ids``.

    The digests are of the ids as little-endian 32-bit integers and of the
    decoded bytes. A null text is an empty one. One row per row of ``docs``,
    whatever its id.
    """
    pairs = BytePairs(read_ranks(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(pairs)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = coder.encode(value.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest(), ids if keep_ids else None))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string(), pa.binary())[: 3 + keep_ids])]
            yield pa.record_batch([batch.column(0), *columns], names=[id, "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 4 + keep_ids])

    kind = docs.schema[id].dataType.simpleString()
    schema = f"`{id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return docs.select(id, text).mapInArrow(encode, schema)
