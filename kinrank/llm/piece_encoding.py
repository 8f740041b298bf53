"""SentencePiece ids of whole texts: all pieces are looked up at once in a sorted index of a batch's text.

The index holds every suffix of the batch's distinct words, sorted. A piece
stands wherever a suffix begins with it, and those suffixes lie together, so two
binary searches find all its places. Each place is an edge from where the piece
starts to where it ends; going through the edges by position settles, for every
position, the one piece with which the encoding of the text before it ends.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from kinrank.llm.frames import column, map_texts, numbered, slices

#: Stands for a blank inside pieces.
BLANK = "▁"
#: Letters in one index. All arrays grow with it; a text or batch with more distinct words takes several.
INDEX_LETTERS = 400_000
#: Letters per key of the index, and bits per letter.
_PER_KEY, _BITS = 5, 12


@dataclass(frozen=True)
class Pieces:
    """Arrays over the ids of a byte-pair model with byte fallback."""

    text: list[str]  # empty for bytes, controls and pieces of several blanks
    blanks: dict[int, int]  # the ids of pieces of blanks, by how many
    first_byte: int  # the id of byte 0
    letters: np.ndarray  # sorted code points that occur in pieces; a letter's number is its place here, from 1
    length: np.ndarray
    left: np.ndarray  # the two pieces that merge into a piece last, -1 for single letters
    right: np.ndarray
    merges: np.ndarray  # sorted keys left * n + right of all pairs that can merge
    merged: np.ndarray  # the pieces they give
    inside: np.ndarray  # sorted keys of all two letters that stand side by side in a piece
    ids: np.ndarray  # the ids to search for
    low: np.ndarray  # keys between which the suffixes that begin with these pieces lie
    high: np.ndarray


def load_pieces(model_file: str | None = None) -> Pieces:
    """The pieces of a model; by default of ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    The model must be of the byte-pair kind, keep white space as it is and
    spell unknown letters as bytes. Its pieces merge in the order of their ids,
    pieces of blanks after all others, as such models are trained.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    text = ["" if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            else model.id_to_piece(i) for i in range(n)]
    blanks = {len(t): i for i, t in enumerate(text) if t and not t.strip(BLANK)}
    text = [t if t == BLANK or t.strip(BLANK) else "" for t in text]
    number = {t: i for i, t in enumerate(text) if t}
    scores = [model.get_score(i) for i, t in enumerate(text) if len(t) > 1]
    if scores != sorted(scores, reverse=True) or any(BLANK in t[1:] for t in number):
        raise ValueError(f"{path}: not a byte-pair model whose ids follow the order of merging")
    letters = np.array(sorted({ord(c) for t in number for c in t}), np.uint32)
    left, right = np.full(n, -1), np.full(n, -1)
    pairs = {number[piece[:k]] * n + number[piece[k:]]: i for piece, i in number.items() for k in range(1, len(piece))
             if piece[:k] in number and piece[k:] in number}
    for piece, i in sorted(number.items(), key=lambda x: len(x[0])):
        if len(piece) > 1:
            parts = _merge(list(piece), number)
            if parts is None:  # the piece's own letters merge into others, so it never comes about
                text[i] = ""
            else:
                left[i], right[i] = parts
    merges = np.array(sorted(pairs))
    ids = np.array([i for i, t in enumerate(text) if t])
    length = np.array([len(t) for t in text])
    width = -(-int(length.max()) // _PER_KEY) * _PER_KEY
    codes = np.zeros((len(ids), width), np.uint64)
    for row, i in zip(codes, ids, strict=True):
        row[:length[i]] = np.searchsorted(letters, [ord(c) for c in text[i]]) + 1
    past = np.where(np.arange(width) < length[ids][:, None], codes, 2**_BITS - 1).astype(np.uint64)
    inside = np.unique([_pair(*np.searchsorted(letters, [ord(a), ord(b)]) + 1) for t in number for a, b in zip(t, t[1:], strict=False)])
    return Pieces(text, blanks, model.piece_to_id("<0x00>"), letters, length, left, right, merges, np.array([pairs[k] for k in merges.tolist()]),
                  inside, ids, _keys(codes), _keys(past))


def _pair(a, b):
    return a * 65_536 + b


def _keys(codes: np.ndarray) -> np.ndarray:
    """Columns of letters packed by ``_PER_KEY`` into one key each, first letters highest."""
    return np.stack([sum(codes[:, at + k] << np.uint64(_BITS * (_PER_KEY - 1 - k)) for k in range(_PER_KEY))
                     for at in range(0, codes.shape[1], _PER_KEY)])


def _merge(parts: list[str], number: dict[str, int]) -> tuple[int, int] | None:
    """The last two parts when letters merge, the lowest id first, into one piece; None if they don't become one."""
    while len(parts) > 2:
        best = min((number.get(a + b, len(number) * 2), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if best[0] == len(number) * 2:
            return None
        parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return number[parts[0]], number[parts[1]]


def stay_apart(p: Pieces, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each piece of ``a`` followed by that of ``b`` is encoded as just these two.

    It is not if, while their letters merge, the last part of one and the first
    part of the other can merge before either is merged within its own piece.
    Parts are followed from the whole pieces back to single letters.
    """
    n, never = len(p.text), np.iinfo(np.int64).max
    apart, rows = np.ones(len(a), bool), np.arange(len(a))
    end_a, end_b = np.full(len(a), never), np.full(len(a), never)  # when the part is merged within its piece
    while len(rows):
        key = a * n + b
        at = np.minimum(np.searchsorted(p.merges, key), len(p.merges) - 1)
        crossing = (p.merges[at] == key) & (p.merged[at] < end_a) & (p.merged[at] <= end_b)
        apart[rows[crossing]] = False
        # Back in time: the part that came about later is taken apart.
        born_a, born_b = np.where(p.left[a] < 0, -1, a), np.where(p.left[b] < 0, -1, b)
        later_a = born_a >= born_b
        go = ~crossing & ((born_a >= 0) | (born_b >= 0))
        end_a, end_b = np.where(later_a, a, end_a)[go], np.where(later_a, end_b, b)[go]
        a, b = np.where(later_a, p.right[a], a)[go], np.where(later_a, b, p.left[b])[go]
        rows = rows[go]
    return apart


def _dense(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the different keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def find_edges(p: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in ``codes`` where a piece stands: start positions and piece ids."""
    n, reach = len(codes), _PER_KEY * len(p.low)
    padded = np.concatenate([codes, np.zeros(reach + _PER_KEY, np.uint64)])
    head = sum(padded[k:n + reach + k] << np.uint64(_BITS * (_PER_KEY - 1 - k)) for k in range(_PER_KEY))
    # Suffixes sorted by their first letters get a rank, and ranks of later letters refine it.
    ranks = rank = _dense(head)
    for k in range(_PER_KEY, reach, _PER_KEY):
        rank = _dense(rank[:n] << 32 | ranks[k:n + k])
    order = np.argsort(rank[:n]).astype(np.int32)
    keys = [head[k:n + k][order] for k in range(0, reach, _PER_KEY)]

    def place(wanted: np.ndarray) -> np.ndarray:
        """How many suffixes sort before each wanted key."""
        low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], len(order))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            before, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, want in zip(keys, wanted, strict=True):
                here = key[middle]
                before |= equal & (here < want)
                equal &= here == want
            open_ = low < high
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return low

    first, last = place(p.low), place(p.high)
    count = last - first
    return order[np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)], np.repeat(p.ids.astype(np.int32), count)


def encode_words(p: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words``, one word after the other, and how many each word has."""
    points = np.frombuffer("\0".join([*words, ""]).replace(" ", BLANK).encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.minimum(np.searchsorted(p.letters, points), len(p.letters) - 1)
    codes = np.where(p.letters[at] == points, at + 1, 0).astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1) - 1
    is_end = np.zeros(len(points), bool)
    is_end[ends] = True
    codes[is_end] = 0
    # No piece reaches over two letters that stand side by side in none, so the text falls into short sections.
    pair = _pair(codes[:-1], codes[1:]).astype(np.int64)
    joined = p.inside[np.minimum(np.searchsorted(p.inside, pair), len(p.inside) - 1)] == pair
    starts = np.concatenate([[0], np.flatnonzero(~joined) + 1])
    offset = np.arange(len(codes)) - np.repeat(starts, np.diff([*starts, len(codes)]))
    where, piece = find_edges(p, codes)
    depth = offset[where]
    order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 65_536 else depth, kind="stable")
    where, piece, depth = where[order], piece[order], depth[order]
    last = np.full(len(codes) + 1, -1, np.int32)  # the piece with which the encoding up to a position ends
    cuts = np.searchsorted(depth, np.arange(depth.max() + 2 if len(depth) else 1))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        start, new = where[a:b], piece[a:b]
        if k:
            before = last[start]
            key = before.astype(np.int64) * len(p.text) + new
            unique, back = np.unique(key, return_inverse=True)
            fits = stay_apart(p, unique // len(p.text), unique % len(p.text))[back]
            start, new = start[fits], new[fits]
        last[start + p.length[new]] = new
    token = np.full(len(codes), -1)
    stop = np.concatenate([starts[1:], [len(codes)]])
    begin, known = starts, codes[starts] > 0
    begin, stop = begin[known], stop[known]
    while len(stop):
        piece = last[stop]
        stop = stop - p.length[piece]
        token[stop] = piece
        more = stop > begin
        begin, stop = begin[more], stop[more]
    strange = np.flatnonzero((codes == 0) & ~is_end)
    count = (token >= 0).astype(np.int64)
    spelled = {c: chr(c).encode("utf-8", "replace") for c in np.unique(points[strange]).tolist()}
    count[strange] = [len(spelled[c]) for c in points[strange].tolist()]
    ids = np.repeat(token, count)
    until = np.cumsum(count)
    for i, c in zip(strange.tolist(), points[strange].tolist(), strict=True):
        ids[until[i] - count[i]:until[i]] = np.frombuffer(spelled[c], np.uint8) + p.first_byte
    return ids.astype(np.int32), np.diff(until[ends], prepend=0)


_WORDS = re.compile(" ?[^ ]+| ")


def merge_blanks(p: Pieces, n: int) -> list[int]:
    """The ids of ``n`` blanks in a row: the first two parts that can merge do, again and again."""
    done, rest = [], n
    while rest or len(done) > 1:
        if len(done) > 1 and done[-2] + done[-1] in p.blanks:
            done[-2:] = [done[-2] + done[-1]]
        elif rest:
            done.append(1)
            rest -= 1
        else:
            break
    return [p.blanks[k] for k in done]


def encode_texts(p: Pieces, texts: list[str]) -> list[np.ndarray]:
    """The ids of each whole text. Equal words of the batch are looked up once."""
    number: dict[str, int] = defaultdict(lambda: len(number))
    rows, sizes = [], []
    for text in texts:
        words = _WORDS.findall(" " + text.replace(BLANK, " ")) if text else []
        rows.extend(map(number.__getitem__, words))
        sizes.append(len(words))
    if not rows:
        return [np.zeros(0, np.int32)] * len(texts)
    distinct = list(number)
    parts = [encode_words(p, distinct[a:b]) for a, b in slices([len(w) + 1 for w in distinct], INDEX_LETTERS)]
    ids, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    first, word = np.cumsum(count) - count, np.array(rows)
    each = count[word]
    out = ids[np.arange(each.sum()) + np.repeat(first[word] - (np.cumsum(each) - each), each)]
    starts = np.concatenate([[0], np.cumsum(each)])[np.cumsum([0, *sizes])]
    # Blanks that joined no word join each other.
    blank = np.concatenate([[False], out == p.blanks[1], [False]])
    follows = blank[1:-1] & blank[:-2]
    follows[starts[:-1][starts[:-1] < len(out)]] = False
    if follows.any():
        begin = np.flatnonzero(blank[1:-1] & ~follows)
        length = np.add.reduceat(blank[1:-1].astype(np.int64), begin)
        for n in np.unique(length[length > 1]).tolist():
            merged = merge_blanks(p, n)
            at = begin[length == n][:, None] + np.arange(n)
            out[at] = [*merged, *[-1] * (n - len(merged))]
        starts = np.concatenate([[0], np.cumsum(out >= 0)])[starts]
        out = out[out >= 0]
    return np.split(out, starts[1:-1])


def spellings(p: Pieces) -> list[bytes]:
    """What each id stands for in a decoded text."""
    out = [bytes([i - p.first_byte]) if 0 <= i - p.first_byte < 256 else t.replace(BLANK, " ").encode() for i, t in enumerate(p.text)]
    for n, i in p.blanks.items():
        out[i] = b" " * n
    return out


def decode_ids(spelling: list[bytes], ids: np.ndarray) -> bytes:
    """The text of a sequence of ids, without the blank that encoding puts first."""
    return b"".join(map(spelling.__getitem__, ids.tolist())).removeprefix(b" ")


def encode_documents(docs: DataFrame, pieces: Pieces, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` tells whether the ids decode to exactly the text, which fails
    only where the text itself holds the sign that stands for a blank. A null
    text has null ids, an empty one none; both count as restored.
    """
    def start():
        spelling = spellings(pieces)

        def encode(texts):
            ids = encode_texts(pieces, [(t or b"").decode("utf-8", "replace") for t in texts])
            return [[None if t is None else i for t, i in zip(texts, ids, strict=True)],
                    [None if t is None else len(i) for t, i in zip(texts, ids, strict=True)],
                    [decode_ids(spelling, i) == (t or b"") for t, i in zip(texts, ids, strict=True)]]

        return encode

    return map_texts(docs, text_col, keep, "piece_ids array<int>, n_pieces long, round_trip boolean", start)


def decode_documents(encoded: DataFrame, pieces: Pieces, keep: list[str], ids_col: str = "piece_ids") -> DataFrame:
    """The ``keep`` columns of every row with the ``text`` of its ids; null ids have a null text."""
    columns = [*keep, ids_col]
    schema = StructType([*(encoded.schema[c] for c in keep), StructField("text", StringType())])

    def run(batches):
        spelling = spellings(pieces)
        for batch in batches:
            texts = [None if not x.is_valid else decode_ids(spelling, x.values.to_numpy()).decode("utf-8", "replace")
                     for x in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], names=[*keep, "text"])

    return numbered(encoded.select(*map(column, columns))).mapInArrow(run, schema)
