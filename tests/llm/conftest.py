import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty and very long texts, repeats, null columns and clashing column names."""
    words = "amber basin cedar delta ember fjord grove haven inlet jetty".split()
    long = " ".join(words[(i * i) % 10] + str(i % 97) for i in range(30_000))
    story = " ".join(words[(i * 7 + i // 3) % 10] + "s" * (i % 3) for i in range(120))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "!!! ...", "en", None), (4, long, "en", "a"), (5, story, None, "a"),
            (6, story, "en", "b"), (7, story.upper() + "!", "en", "b"), (8, story + " end", "en", "b"), (9, "amber", "de", "c"),
            (10, "ein kurzer Text über Häuser", "de", "c"), (11, "日本語 😀 \x00 text", "ja", "c")]
    return spark.createDataFrame([(*r, "kept", 0.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, shard string, score double")
