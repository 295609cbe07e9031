"""Compressing token ids with an adaptive, context-mixing range coder.

The last two ids, the last one and none at all (orders 2, 1 and 0) each predict the next
id.  Orders 2 and 1 name the id that followed last time, and remember how often in a row
that was right.  Order 0 gives every id a chance by how often the block has had it.  How
much each order counts follows from how well it did so far when orders 2 and 1 were as
sure as now.  The mixed chances drive the range coder.

Blocks start with a fresh model and have a checksum, so each can be read on its own.  The
ids of a block are cut into lanes of equal length.  All lanes advance together, one id
each a step, and share the block's model; arrays hold one entry for each lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block.
BLOCK_IDS = 1 << 22
#: Ids in a lane, at most.
LANE_IDS = 512

_HEAD = struct.Struct("<III")  # ids, bytes, checksum
_IDS = 1 << 16  # ids that can be coded
_SLOTS = 1 << 16  # contexts of each order that a block remembers
# Chances are whole parts of these totals: those of the three orders, and those of the
# ids in order 0.
_ORDER_BITS, _ID_BITS = 12, 20
_COUNT_AGAIN = 32  # steps after which order 0 counts again; it does so earlier at first


def encode_ids(ids: np.ndarray) -> bytes:
    """Blocks of up to ``BLOCK_IDS`` ids (below 65,536), each with its checksum."""
    out = []
    for start in range(0, len(ids), BLOCK_IDS):
        part = ids[start:start + BLOCK_IDS]
        lanes, steps = _shape(len(part))
        table = np.zeros((lanes, steps), np.int64)
        table.ravel()[:len(part)] = part
        coder = _Encoder(lanes)
        _run(coder, table.T.copy())
        data = coder.finish()
        out += _HEAD.pack(len(part), len(data), _checksum(part)), data
    return b"".join(out)


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of all blocks in ``data``; raises ValueError if a checksum is wrong."""
    out, at = [np.zeros(0, np.uint32)], 0
    while at < len(data):
        size, length, checksum = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        lanes, steps = _shape(size)
        table = np.zeros((steps, lanes), np.int64)
        _run(_Decoder(lanes, data[at:at + length]), table)
        at += length
        out.append(table.T.ravel()[:size].astype(np.uint32))
        if _checksum(out[-1]) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
    return np.concatenate(out)


def _shape(size: int) -> tuple[int, int]:
    """Lanes of a block, and ids in each; the last lane is filled up with zeros."""
    lanes = -(-size // LANE_IDS)
    return lanes, -(-size // lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _bounds(counts: np.ndarray, bits: int) -> np.ndarray:
    """Where the share of each choice begins and ends, of ``1 << bits`` parts in all.

    Shares follow the counts of the last axis, and every choice has one part at least.
    """
    n = counts.shape[-1]
    sums = np.zeros((*counts.shape[:-1], n + 1), np.int64)
    np.cumsum(counts, axis=-1, out=sums[..., 1:])
    return np.arange(n + 1) + sums * ((1 << bits) - n) // sums[..., -1:]


def _run(coder, table: np.ndarray) -> None:
    """Pass the ids of each step (a row of ``table``) through the coder.

    An encoder reads the ids, a decoder fills them in; the model is the same for both.
    """
    steps, lanes = table.shape
    known = [np.zeros(_SLOTS, np.int32) for _ in range(2)]  # id, then times right (0 to 3)
    right = np.ones((16, 3), np.int64)  # by times right of both: which order had the id
    seen = np.zeros(_IDS, np.int64)
    seen[0] = 1
    counted = 0
    one = two = np.zeros(lanes, np.int64)
    for step in range(steps):
        if step == 0 or step == min(2 * counted, counted + _COUNT_AGAIN) or step == 1:
            seen += np.bincount(table[counted:step].ravel(), minlength=_IDS)
            coder.expect(_bounds(seen, _ID_BITS))
            counted = step
        first = one * 40503
        slots = [first + two * 60493 & _SLOTS - 1, first & _SLOTS - 1]
        found = [k.take(s) for k, s in zip(known, slots)]
        names = [f >> 2 for f in found]
        sure = [f & 3 for f in found]
        row = sure[0] * 4 + sure[1]
        order, ids = coder.code(_bounds(right, _ORDER_BITS).astype(np.uint64), row, names,
                                table[step])
        right += np.bincount(row * 3 + order, minlength=48).reshape(16, 3)
        for k, s, name, times in zip(known, slots, names, sure):
            k[s] = ids << 2 | np.minimum(times + 1, 3) * (name == ids)
        table[step] = ids
        one, two = ids, one


class _Range:
    """The interval of each lane: 64 bits, passed on in words of 32 bits."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.size = np.full(lanes, 2**64 - 1, np.uint64)

    def expect(self, bounds: np.ndarray) -> None:
        """Set the chances of ids in order 0."""
        self.begin = bounds[:-1].astype(np.uint32)
        self.share = np.diff(bounds).astype(np.uint32)

    def narrow(self, bounds: np.ndarray, at: np.ndarray, unit: np.ndarray) -> None:
        """Keep the part of the interval that belongs to the order of the id."""
        begin = bounds.take(at)
        self.low += begin * unit
        self.size = (bounds.take(at + 1) - begin) * unit

    def narrow_to_id(self, lanes: np.ndarray, ids: np.ndarray, unit: np.ndarray) -> None:
        """Keep the part of the interval that belongs to the id in order 0."""
        self.low[lanes] += self.begin.take(ids) * unit
        self.size[lanes] = self.share.take(ids) * unit

    def renew(self) -> None:
        """Pass on a word where the interval has become small.

        An interval across a border between words is cut off there, so that nothing
        carries over.
        """
        todo = np.flatnonzero(self.size < np.uint64(1 << 32))
        if len(todo):
            low, size = self.low[todo], self.size[todo]
            border = (~low & np.uint64(0xFFFFFFFF)) + np.uint64(1)
            self.shift(todo, low)
            self.low[todo] = low << np.uint64(32)
            self.size[todo] = np.minimum(size, border) << np.uint64(32)


class _Encoder(_Range):
    """Writes words in the order in which a decoder will ask for them."""

    def __init__(self, lanes: int):
        super().__init__(lanes)
        self.words = np.zeros((lanes, 256), "<u4")
        self.used = np.zeros(lanes, np.int64)

    def code(self, bounds, row, names, ids):
        order = (ids != names[0]) * (2 - (ids == names[1]))
        # Order 0 codes an id that another order names, too, where that is shorter.
        named = np.flatnonzero(order < 2)
        shares = np.diff(bounds)
        here = row[named]
        rather = (shares[here, 2] * self.share.take(ids[named]) >> np.uint64(_ID_BITS)
                  > shares[here, order[named]])
        order[named[rather]] = 2
        self.narrow(bounds, row * 4 + order, self.size >> np.uint64(_ORDER_BITS))
        other = np.flatnonzero(order == 2)
        self.narrow_to_id(other, ids[other], self.size[other] >> np.uint64(_ID_BITS))
        self.renew()
        return order, ids

    def shift(self, lanes, low):
        used = self.used[lanes]
        if used.max() >= self.words.shape[1]:
            self.words = np.concatenate([self.words, np.zeros_like(self.words)], axis=1)
        self.words[lanes, used] = low >> np.uint64(32)
        self.used[lanes] = used + 1

    def finish(self) -> bytes:
        """The number of words of each lane, then the words.

        The last word of a lane is the first one in its interval that zeros may follow.
        """
        self.shift(np.arange(len(self.low)), self.low + np.uint64(0xFFFFFFFF))
        filled = np.arange(self.words.shape[1]) < self.used[:, None]
        return self.used.astype("<u2").tobytes() + self.words[filled].tobytes()


class _Decoder(_Range):
    def __init__(self, lanes: int, data: bytes):
        super().__init__(lanes)
        used = np.frombuffer(data, "<u2", lanes).astype(np.int64)
        # Zeros follow the words of a lane; there is one after the words of all lanes.
        self.words = np.concatenate([np.frombuffer(data, "<u4", offset=2 * lanes),
                                     np.zeros(1, "<u4")]).astype(np.uint64)
        self.end = np.cumsum(used)
        self.next = self.end - used
        self.value = np.zeros(lanes, np.uint64)
        for _ in range(2):
            self.shift(np.arange(lanes), None)

    def expect(self, bounds):
        super().expect(bounds)
        self.id_at = np.repeat(np.arange(_IDS, dtype=np.uint16), np.diff(bounds))

    def code(self, bounds, row, names, _):
        unit = self.size >> np.uint64(_ORDER_BITS)
        ahead = self.value - self.low
        at = row * 4
        order = ((ahead >= bounds.take(at + 1) * unit).astype(np.int64)
                 + (ahead >= bounds.take(at + 2) * unit))
        self.narrow(bounds, at + order, unit)
        ids = np.where(order == 0, names[0], names[1])
        other = np.flatnonzero(order == 2)
        unit = self.size[other] >> np.uint64(_ID_BITS)
        # What is left over after the division belongs to no id, unless data are damaged.
        place = (self.value[other] - self.low[other]) // unit
        ids[other] = self.id_at.take(place.astype(np.int64), mode="clip")
        self.narrow_to_id(other, ids[other], unit)
        self.renew()
        return order, ids

    def shift(self, lanes, _):
        place = self.next[lanes]
        found = np.where(place < self.end[lanes], place, len(self.words) - 1)
        self.value[lanes] = (self.value[lanes] << np.uint64(32)
                             | self.words.take(found, mode="clip"))
        self.next[lanes] = place + 1
