"""Split text into the units that the language model scores.

Each token is encoded as two units. The boundary unit uses the previous token's suffix as context to predict this
token's prefix. The body unit is the token plus a trailing space and predicts the remaining bytes; very long tokens
overflow into continuation units. A unit's cost is independent of its position, so each distinct unit in the corpus
is modelled only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.batches import encode
from ordermart.llm.texts import to_list_array, sizes_to_offsets

SPACE = ord(" ")
# Boundary unit layout: space, last TAIL bytes of the previous token, space, first HEAD bytes of the current token.
# No body unit starts with this pattern.
TAIL, HEAD = 3, 2
BOUNDARY_BYTES = TAIL + HEAD + 2
# Maximum bytes predicted per unit, which keeps pages small. `build_continuation_units` handles the overflow.
UNIT_BYTES = 256


def to_byte_buffer(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    (joined,) = pc.binary_join(to_list_array(units, [0, len(units)]), b"")
    return np.frombuffer(joined.as_buffer(), np.uint8), sizes_to_offsets(
        pc.binary_length(units).to_numpy()
    )


def build_token_bodies(tokens: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(tokens, b"", b" ")


def build_continuation_units(token_bodies: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the continuation units for bytes beyond `UNIT_BYTES`, and the token index of each unit.

    They start like boundary units, but use a tab as the separator.
    """
    units = []
    token_indices = []
    step = UNIT_BYTES - (BOUNDARY_BYTES - HEAD)
    for token_idx in np.flatnonzero(
        pc.binary_length(token_bodies).to_numpy() > UNIT_BYTES
    ):
        body = token_bodies[token_idx].as_py()
        for offset in range(UNIT_BYTES, len(body), step):
            units.append(
                b" "
                + body[offset - TAIL : offset]
                + b"\t"
                + body[offset : offset + step]
            )
            token_indices.append(token_idx)
    return pa.array(units, pa.binary()), np.array(token_indices, np.int64)


def pack_token_ends(token_bodies: pa.Array) -> np.ndarray:
    """Pack each token's last TAIL and first HEAD bytes into one integer, padding short tokens with spaces."""
    data, offsets = to_byte_buffer(token_bodies)
    starts = offsets[:-1]
    space_pos = offsets[1:] - 1
    packed_ends = np.zeros(len(token_bodies), np.uint64)
    for pos in [
        *(space_pos - i for i in range(TAIL, 0, -1)),
        *(starts + i for i in range(HEAD)),
    ]:
        packed_ends = packed_ends << 8 | data[np.where(pos < starts, space_pos, pos)]
    return packed_ends


def find_token_boundaries(
    packed_ends: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed boundaries in `token_ids`, and each token's index into them.

    `token_ids` must cover whole documents. The last token ends a document, so it wraps around to precede the first.
    """
    (tails, tail_ids), (heads, head_ids) = (
        encode([pa.array(part)]) for part in np.divmod(packed_ends, 1 << 8 * HEAD)
    )
    # Dictionary-encoding the tails and heads lets the per-token arrays use a small integer dtype.
    pair_dtype = np.min_scalar_type(len(tails) * len(heads))
    pairs = np.roll((tail_ids.astype(pair_dtype) * len(heads))[token_ids], 1)
    pairs += head_ids.astype(pair_dtype)[token_ids]
    encoded = pa.array(pairs).dictionary_encode()
    tail_idx, head_idx = np.divmod(encoded.dictionary.to_numpy(), len(heads))
    return (
        tails.to_numpy()[tail_idx] << 8 * HEAD | heads.to_numpy()[head_idx],
        encoded.indices.to_numpy(),
    )


def build_boundary_units(boundaries: np.ndarray) -> pa.Array:
    byte_matrix = (
        boundaries.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -(TAIL + HEAD) :]
    )
    buffer = pa.py_buffer(np.insert(byte_matrix, [0, TAIL], SPACE, axis=1).tobytes())
    return pa.Array.from_buffers(
        pa.binary(BOUNDARY_BYTES), len(boundaries), [None, buffer]
    ).cast(pa.binary())
