import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.llm import id_coder
from fxledger.llm.id_coder import decode_ids, encode_ids


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 65535) | st.integers(0, 3), max_size=400), st.integers(1, 90))
def test_round_trip(monkeypatch_block, ids, size):
    monkeypatch_block(size)
    assert decode_ids(encode_ids(np.array(ids, np.uint32))).tolist() == ids


@pytest.fixture(scope="module")
def monkeypatch_block():
    block = id_coder.BLOCK_IDS
    yield lambda size: setattr(id_coder, "BLOCK_IDS", size)
    id_coder.BLOCK_IDS = block


def test_long_rows_and_compression(monkeypatch_block):
    monkeypatch_block(4096)
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 49408, 50)
    ids = np.concatenate([rng.zipf(1.3, 60_000) % 49408, np.tile(phrase, 600), np.zeros(9000, int)])
    data = encode_ids(ids)
    assert (decode_ids(data) == ids).all()
    assert len(data) < len(ids)  # half of two bytes each
    assert len(encode_ids(np.tile(phrase, 1000))) < 10_000


def test_a_changed_block_is_noticed():
    data = bytearray(encode_ids(np.arange(5000)))
    data[100] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(data))


def test_frequent_ids_take_less_room_whatever_their_order(monkeypatch_block):
    monkeypatch_block(1 << 22)  # as in files
    rng = np.random.default_rng(5)
    few = rng.choice(rng.integers(0, 1 << 16, 16), 100_000)
    assert len(encode_ids(few)) < 100_000 * 4.3 / 8  # 4 bits tell 16 ids apart
