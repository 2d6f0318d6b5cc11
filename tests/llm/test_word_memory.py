"""What tasks remember of earlier texts is bounded and changes no result."""

import numpy as np
import pyarrow as pa

from starmart.llm import toxicity


def test_forgetting_words_keeps_the_margins(monkeypatch):
    weights = np.random.default_rng(5).normal(size=toxicity.LETTERS**3).astype(np.float32)
    model = toxicity.ToxicityModel(weights, 0.1)
    letters = "abcdefghij"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in "xyz"]
    parts = [pa.array([" ".join(words[k : k + 10]), "a b c d e"]) for k in range(0, len(words), 10)]
    whole = toxicity.DocumentScorer(model)
    expected = [whole.margins(part) for part in parts]
    monkeypatch.setattr(toxicity, "MOST_WORDS", 100, raising=False)
    small = toxicity.DocumentScorer(model)
    np.testing.assert_allclose([small.margins(part) for part in parts], expected, rtol=1e-5)
    assert len(small._words) <= 120 < len(whole._words)
