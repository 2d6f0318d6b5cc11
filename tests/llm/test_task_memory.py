"""What a task holds at once is bounded."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starmart.llm import chunks, near_dedup, queries, repeats


def test_shingles_need_no_memory_of_earlier_words():
    shingler = near_dedup.Shingler()
    parts = [pa.array([" ".join(f"w{k}x{i}" for i in range(1000))]) for k in range(5)]
    found = [shingler.sets(part)[0] for part in parts]
    assert len(shingler._words._known) <= 1000
    for part, expected in zip(parts, found):
        np.testing.assert_array_equal(near_dedup.Shingler().sets(part)[0], expected)


def test_a_block_full_of_repeats_stays_small():
    text = np.random.default_rng(3).integers(97, 123, repeats.BLOCK_BYTES, dtype=np.uint8).tobytes()
    search = repeats._Search({"text": text, "sizes": [len(text)]}, 50, 1, 40)
    tracemalloc.start()
    try:
        # Every string also starts in another block.
        everywhere = {0: b"\xff" * (len(text) // 8 + 1)}
        gone = search.repeated(everywhere, everywhere)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert gone.all()
    assert peak < 160 << 20


def test_encoding_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{k % 50}" for k in range(1000))] * 8000)
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    encoder = chunks.LibraryEncoder(queries.word_tokenizer())
    encoder.encode(texts.slice(0, 1))
    tracemalloc.start()
    try:
        for part in chunks.slices(batch):
            encoder.encode(part.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 << 20
