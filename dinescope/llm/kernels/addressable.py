"""File format for directly addressable codes (Brisaboa, Ladra and Navarro, IP&M 2013).

Level 0 holds the lowest bits of every id, and each further level holds the next bits of the ids
that need more. A level's continuation bitmap flags those ids, and the number of set bits before an
id is its index in the next level. A rank directory makes that count a constant-time lookup.

A file is a sequence of little-endian 64-bit words:

    magic, number of documents D, number of levels L
    L x (chunk width in bits, number of chunks)
    D document ids, their null bitmap, D + 1 token offsets
    per level: its packed chunks, and for all but the last the continuation bitmap and
               the number of set bits before each block of 512 bits
"""

import numpy as np
import pyarrow as pa

from dinescope.llm.kernels.runs import run_offsets

MAGIC = b"TOKDAC01"

_BLOCK_WORDS = 8
_ONE = np.uint64(1)


def encode_file(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Serialize documents, given their concatenated uint32 token ids and their lengths."""
    widths = optimal_chunk_widths(ids)
    header = []
    levels = []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        levels.append(_pack(ids & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            ids = ids >> width
            has_more_bits = ids > 0
            bitmap = _pack_bitmap(has_more_bits)
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            )
            levels += [bitmap, run_offsets(block_popcounts)[:-1]]
            ids = ids.compress(has_more_bits)
    sections = [
        np.array([len(lengths), len(widths), *header], np.int64),
        doc_ids.fill_null(0).to_numpy(),
        _pack_bitmap(doc_ids.is_null().to_numpy(zero_copy_only=False)),
        run_offsets(lengths),
        *levels,
    ]
    return b"".join([MAGIC, *(section.tobytes() for section in sections)])


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize file size, by dynamic programming over bit positions."""
    num_bits = max(1, int(ids.max(initial=0)).bit_length())
    counts_by_bit = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << low) for low in range(1, num_bits)),
    ]
    continuation_cost = 1 + 1 / _BLOCK_WORDS
    best: dict[int, tuple[float, list[int]]] = {num_bits: (0, [])}
    for low in reversed(range(num_bits)):
        best[low] = min(
            (
                cost
                + counts_by_bit[low]
                * (high - low + continuation_cost * (high < num_bits)),
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


class TokenFile:
    """A view of a token file. With a memory map, a lookup reads only the pages it needs."""

    def __init__(self, content: bytes | pa.Buffer | np.memmap):
        words = np.frombuffer(content, "<u8")
        if words[:1].tobytes() != MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        cursor = 1

        def read_words(count: int) -> np.ndarray:
            nonlocal cursor
            cursor += count
            if cursor > len(words):
                raise ValueError("the token file is cut short")
            return words[cursor - count : cursor]

        num_docs, num_levels = read_words(2).tolist()
        level_headers = read_words(2 * num_levels).reshape(num_levels, 2).tolist()
        self._doc_ids = read_words(num_docs).view(np.int64)
        self._null_ids = read_words(_bitmap_word_count(num_docs))
        self.offsets = read_words(num_docs + 1).view(np.int64)
        self._levels, self._links = [], []
        for level, (width, count) in enumerate(level_headers, 1):
            self._levels.append(
                (read_words(_packed_word_count(count, width)), width, count)
            )
            if level < num_levels:
                bitmap_size = _bitmap_word_count(count)
                self._links.append(
                    (read_words(bitmap_size), read_words(bitmap_size // _BLOCK_WORDS))
                )

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._doc_ids, mask=_unpack_bitmap(self._null_ids, len(self._doc_ids))
        )

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the ids at `positions`, using one chunk read and one rank query per level."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(
                f"positions must lie below {len(self)} and not be negative"
            )
        ids = np.zeros(len(positions), np.uint64)
        pending = np.arange(len(positions))
        level_positions = positions.astype(np.uint64)
        shift = 0
        for level, (chunks, width, _) in enumerate(self._levels):
            ids[pending] |= _chunks_at(chunks, width, level_positions) << shift
            shift += width
            if level < len(self._links):
                bitmap, directory = self._links[level]
                has_more_bits = (
                    bitmap[level_positions >> 6] >> (level_positions & 63) & 1
                ).astype(bool)
                pending = pending[has_more_bits]
                level_positions = _rank(
                    bitmap, directory, level_positions[has_more_bits]
                )
        return ids.astype(np.uint32)

    def all_tokens(self) -> np.ndarray:
        """Decode all ids in order. A full scan needs the bitmaps but no rank queries."""
        ids = _unpack(*self._levels[-1])
        for level in reversed(range(len(self._links))):
            chunks, width, count = self._levels[level]
            high_bits = ids
            ids = _unpack(chunks, width, count)
            ids[np.flatnonzero(_unpack_bitmap(self._links[level][0], count))] |= (
                high_bits << width
            )
        return ids


def _packed_word_count(count: int, width: int) -> int:
    """Count the words for whole groups of 64 chunks, plus one so a lookup can always read two."""
    return -(-count // 64) * width + 1


def _bitmap_word_count(count: int) -> int:
    return -(-count // (64 * _BLOCK_WORDS)) * _BLOCK_WORDS


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, 8 * _bitmap_word_count(len(flags)) - len(packed))).view(
        np.uint64
    )


def _unpack_bitmap(bitmap: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), count=count, bitorder="little").view(
        bool
    )


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Every 32 fill `width` 32-bit words, so each lane is one vectorized step."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 32).T.copy()
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, 32)
        words[word] |= lane << bit
        if bit + width > 32:
            words[word + 1] |= lane >> 32 - bit
    return np.pad(words.T.ravel(), (0, 2))


def _unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    words = packed[:-1].view(np.uint32).reshape(-1, width).T.copy()
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, 32)
        np.right_shift(words[word], bit, out=lane)
        if bit + width > 32:
            lane |= words[word + 1] << 32 - bit
        lane &= np.uint32((1 << width) - 1)
    return lanes.T.ravel()[:count]


def _chunks_at(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    word, bit = np.divmod(positions * width, 64)
    return (packed[word] >> bit | packed[word + 1] << 1 << 63 - bit) & (1 << width) - 1


def _rank(
    bitmap: np.ndarray, directory: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Count the set bits before each position: its directory entry plus in-block popcounts."""
    block, word = np.divmod(positions >> 6, _BLOCK_WORDS)
    word_popcounts = np.bitwise_count(bitmap.reshape(-1, _BLOCK_WORDS)[block])
    preceding_popcount = word_popcounts.sum(
        axis=1, where=np.arange(_BLOCK_WORDS) < word[:, None]
    )
    partial_popcount = np.bitwise_count(
        bitmap[positions >> 6] & (_ONE << (positions & 63)) - _ONE
    )
    return directory[block] + preceding_popcount + partial_popcount
