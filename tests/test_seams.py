"""Test that tracing outlines per cell and stitching them at cell boundaries matches tracing them in one pass."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from emberline.functions.overlay import trace_pieces, wound_oddly
from emberline.functions.rings import extract_rings
from tests.brute_force import extract_pieces
from tests.shapes import PIECES_ARROW_TYPE, rectangle, shape

_TANGLED_RINGS = st.lists(
    st.lists(
        st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=3, max_size=12
    ),
    min_size=1,
    max_size=3,
)


def test_trace_pieces_rejects_oversized_shape():
    oversized_rings = extract_rings(
        pa.array([shape([rectangle(0, 0, 9000, 10)])["pieces"]], PIECES_ARROW_TYPE)
    )[0]
    with pytest.raises(ValueError, match="may span"):
        trace_pieces(oversized_rings, 1, wound_oddly)
