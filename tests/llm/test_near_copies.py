import random

import numpy as np
import pyarrow as pa

from salesprep.llm.near_copies import (
    compute_duplicate_weights,
    compute_minhash_sketches,
)
from tests.llm.corpus import generate_text


def test_downweights_only_near_duplicates_with_same_label():
    text, unrelated_text = (generate_text(random.Random(seed), 200) for seed in (0, 1))
    texts = pa.array([text, unrelated_text, f"{text} more", "", "one", f"{text} again"])
    labels = np.array([False] * 5 + [True])
    assert list(compute_duplicate_weights(compute_minhash_sketches(texts), labels)) == [
        0.5,
        1,
        0.5,
        1,
        1,
        1,
    ]
