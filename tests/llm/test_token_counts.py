import numpy as np
import pytest

from framelytics.llm.token_counts import count_tokens, list_token_files
from tests.comparing import collect_dicts, collect_sorted_tuples

SEPARATOR = 256
FILES = {
    "empty.bin": [],
    "only separators 100%.bin": [SEPARATOR] * 9,
    "no-separator.bin": [1, 0, 1, 0, 257] * 5,
    "on-the-edges.bin": [1, 2, 3, SEPARATOR, SEPARATOR, 1, 2, SEPARATOR],
    "long-then-open.bin": [5] * 500 + [SEPARATOR, 7, 7],
    "random.bin": np.random.default_rng(0).integers(250, 260, 400).tolist(),
}


def reference_counts(filename, token_ids):
    ends = [
        i + 1
        for i, token in enumerate(token_ids)
        if token == SEPARATOR or i + 1 == len(token_ids)
    ]
    for index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield filename, index, start, end - start, token_ids[end - 1] == SEPARATOR


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 4), ("<u4", 7), ("<u2", 10_000)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, id_type, block_tokens):
    for filename, token_ids in FILES.items():
        np.array(token_ids, id_type).tofile(tmp_path / filename)
    (tmp_path / "notes.txt").write_text("odd")
    files_df = list_token_files(spark, str(tmp_path))
    edge_case_df = (
        files_df.union(files_df)
        .union(spark.sql("VALUES (NULL, 2L), ('gone', NULL)"))
        .selectExpr("*", "1 AS first")
    )
    counts = collect_sorted_tuples(
        count_tokens(edge_case_df, SEPARATOR, id_type, block_tokens)
    )
    expected = [
        row
        for filename, token_ids in FILES.items()
        for row in reference_counts(filename, token_ids)
    ]
    assert [(path.rpartition("/")[2], *rest) for path, *rest in counts] == sorted(
        expected
    )


def test_rejects_file_size_not_multiple_of_token_width(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR)


def test_handles_empty_directory(spark, tmp_path):
    assert not collect_dicts(
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR)
    )
