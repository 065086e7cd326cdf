"""Lossless coding of token-id blocks by mixed predictions.

Three models propose the next id: the id that last followed the two ids
before it, the id that last followed the one id before it, and the
frequencies of ids so far. How far each is trusted is learned while coding,
for each combination of the first two models' recent records. The mixed
distribution drives an arithmetic (range) coder.

A block is cut into equal lanes that are coded side by side, one id of each
lane at a time, so that each step is a few numpy operations over all lanes.
The models are shared by the lanes, start empty in every block and are
updated after each step, which a decoder can follow.

Block format, little-endian: ids in the block, lanes, largest id + 1 and
crc32 of the ids (unsigned 32-bit each), then the number of 32-bit code words
of each lane, then the code words, lane by lane.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids coded in one lane; shorter lanes cost space, longer ones time.
LANE = 256
_ID_BITS = 18  # ids below 262,144
_SHARE_BITS = 12
_FULL = np.int32(1 << _ID_BITS)
_SMALL = np.uint64(1 << 32)
_LOW = np.uint64((1 << 32) - 1)
_W = np.uint64(32)
_TOTAL_BITS = np.uint64(_ID_BITS + _SHARE_BITS)
_CONTEXTS = 1 << 18
_REFRESH = 32  # steps between updates of the frequencies and shares


def _refreshed(t: int) -> int:
    """Step of the last refresh before step ``t`` if one is due there, else 0:
    often at first, then regularly."""
    return t // 2 if t & (t - 1) == 0 and t <= _REFRESH else t - _REFRESH if t % _REFRESH == 0 else 0


class _Models:
    """Predictions for the next id of every lane, and what they learn.

    An entry of ``after_two`` and ``after_one`` is the id that followed that
    context, times four, plus how often it was right of late (0 to 3).
    """

    def __init__(self, lanes: int, n_ids: int):
        self.after_two = np.zeros(_CONTEXTS, np.int32)
        self.after_one = np.zeros(n_ids, np.int32)
        self.seen = np.zeros(n_ids, np.int64)
        self.last = np.zeros(lanes, np.int32)
        self.pair = np.zeros(lanes, np.int32)
        self.record = np.tile(np.array([1, 1, 4, 0], np.int64), 32)  # hits by case and model
        self.refresh(np.zeros(0, np.int32))

    def refresh(self, ids: np.ndarray) -> None:
        """Frequencies of all ids so far, scaled to the id range, and the part
        of the range that each model gets in each case."""
        self.seen += np.bincount(ids, minlength=len(self.seen))
        room = int(_FULL) - len(self.seen)
        freq = 1 + self.seen * room // max(1, int(self.seen.sum()))
        self.freq, self.below = freq.astype(np.int32), (np.cumsum(freq) - freq).astype(np.int32)
        record = self.record.reshape(32, 4)[:, :3]
        shares = np.zeros((32, 4), np.int32)
        shares[:, :3] = 1 + record * ((1 << _SHARE_BITS) - 3) // record.sum(axis=1, keepdims=True)
        self.begin, self.width = (np.cumsum(shares, axis=1, dtype=np.int32) - shares).ravel(), shares.ravel()

    def id_at(self) -> np.ndarray:
        """The id whose frequency range holds each number."""
        found = np.repeat(np.arange(len(self.freq), dtype=np.int32), self.freq)
        return np.append(found, np.full(int(_FULL) - len(found), len(self.freq) - 1, np.int32))

    def propose(self) -> None:
        self.e2, self.e1 = self.after_two[self.pair], self.after_one[self.last]
        self.two, self.one = self.e2 >> 2, self.e1 >> 2
        self.case = ((self.e2 & 3) << 4) + ((self.e1 & 3) << 2) + ((self.two == self.one) * np.int32(64))

    def ranges(self, ids: np.ndarray, at: np.ndarray, miss: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of each lane's id in the mixed distribution."""
        width = self.width[at]
        cum = (self.begin[at] << _ID_BITS) + width * (self.below[ids] * miss)
        return cum.astype(np.uint64), (width * np.where(miss, self.freq[ids], _FULL)).astype(np.uint64)

    def learn(self, ids: np.ndarray, at: np.ndarray) -> None:
        for table, where, entry, said in ((self.after_two, self.pair, self.e2, self.two),
                                          (self.after_one, self.last, self.e1, self.one)):
            trust = entry & 3
            table[where] = np.where(said == ids, entry + (trust < 3),
                                    np.where(trust > 1, entry - 2, ids << 2))
        self.record += np.bincount(at, minlength=128)
        self.pair = (self.last * np.int32(40503) + ids * np.int32(69069)) & np.int32(_CONTEXTS - 1)
        self.last = ids


def _shift(low: np.ndarray, span: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Make room in ``lanes``: their next code words, after which 32 more bits
    of the range are free. A range that crosses a word's border is cut there."""
    a, b = low[lanes], span[lanes]
    low[lanes] = a << _W
    span[lanes] = np.minimum(b, _SMALL - (a & _LOW)) << _W
    return (a >> _W).astype(np.uint32)


def encode_block(ids: np.ndarray) -> bytes:
    """Code a non-empty array of ids below 200,000."""
    ids = np.ascontiguousarray(ids, "<u4")
    n, n_ids = len(ids), int(ids.max()) + 1
    if n_ids > 200_000:
        raise ValueError("ids must be below 200,000")
    lanes = -(-n // LANE)
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    models = _Models(lanes, n_ids)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    owners, words = [], []
    for t in range(steps):
        if _refreshed(t):
            models.refresh(grid[_refreshed(t):t].ravel())
        now = grid[t]
        models.propose()
        miss_two = now != models.two
        miss = miss_two & (now != models.one)
        at = models.case + miss_two + miss
        cum, freq = models.ranges(now, at, miss)
        span >>= _TOTAL_BITS
        low += span * cum
        span *= freq
        full = np.flatnonzero(span < _SMALL)
        if len(full):
            owners.append(full)
            words.append(_shift(low, span, full))
        models.learn(now, at)
    for part in (low >> _W, low & _LOW):
        owners.append(np.arange(lanes))
        words.append(part.astype(np.uint32))
    owner = np.concatenate(owners)
    head = np.array([n, lanes, n_ids, zlib.crc32(ids)], "<u4")
    return b"".join((head.tobytes(), np.bincount(owner, minlength=lanes).astype("<u4").tobytes(),
                     np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4").tobytes()))


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError where its checksum disagrees."""
    n, lanes, n_ids, checksum = (int(x) for x in np.frombuffer(block, "<u4", 4))
    counts = np.frombuffer(block, "<u4", lanes, 16).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=16 + 4 * lanes), [0]).astype(np.uint64)
    steps = -(-n // lanes)
    upcoming = np.cumsum(counts) - counts
    code = words[upcoming] << _W | words[upcoming + 1]
    upcoming += 2
    grid = np.zeros((steps, lanes), np.int32)
    models = _Models(lanes, n_ids)
    id_at = models.id_at()
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    for t in range(steps):
        if _refreshed(t):
            models.refresh(grid[_refreshed(t):t].ravel())
            id_at = models.id_at()
        models.propose()
        span >>= _TOTAL_BITS
        value = np.minimum((code - low) // span, (1 << int(_TOTAL_BITS)) - 1).astype(np.int32)
        share, case = value >> _ID_BITS, models.case
        miss = share >= models.begin[case + 2]
        at = case + (share >= models.begin[case + 1]) + miss
        now = np.where(at == case, models.two, models.one)
        lost = np.flatnonzero(miss)
        where = at[lost]
        within = (value[lost] - (models.begin[where] << _ID_BITS)) // models.width[where]
        now[lost] = id_at[np.minimum(within, _FULL - 1)]
        cum, freq = models.ranges(now, at, miss)
        low += span * cum
        span *= freq
        full = np.flatnonzero(span < _SMALL)
        if len(full):
            _shift(low, span, full)
            code[full] = code[full] << _W | words[np.minimum(upcoming[full], len(words) - 1)]
            upcoming[full] += 1
        grid[t] = now
        models.learn(now, at)
    ids = grid.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a token block is damaged: its checksum disagrees")
    return ids
