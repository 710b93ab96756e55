import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ordertally.llm import substrings
from ordertally.llm.anchors import build_anchor_rows
from ordertally.llm.documents import key_columns
from ordertally.workspace import Scratch, session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def assert_equals_brute_force(result_df: DataFrame, window: int) -> None:
    seen = set()
    for row in sorted(result_df.collect(), key=lambda row: row.doc_id):
        words, removed = split_words(row.text), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (
            len(words),
            len(removed),
            kept_text,
        )
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        assert row.repeats == list(zip(starts, ends, strict=True))


def test_removes_duplicate_substrings_of_at_least_twenty_words(spark):
    shared_words = generate_text(0, 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(shared_words),
        "\n".join(shared_words).upper(),
        "ha " * 21,
    ]
    texts += [
        f"a{size} {'  '.join(shared_words[7 : 7 + size])} b{size}"
        for size in (19, 20, 21, 53)
    ]
    texts += [
        " ".join([*shared_words[:i], "other", *shared_words[i + 1 : 20]])
        for i in range(20)
    ]
    texts += [f"{generate_text(1, 400_000)} {' '.join(shared_words)}"]
    assert_equals_brute_force(
        substrings.remove_duplicate_substrings(documents(spark, enumerate(texts))), 20
    )


@pytest.mark.parametrize(("window", "group_size"), [(1, 64), (6, 16), (20, 200)])
def test_skewed_prefixes_do_not_affect_results(spark, window, group_size):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aaaaabc", k=rng.randrange(120))) for _ in range(60)]
    texts += [generate_text(0, 40)] * 60 + ["a " * 500]
    docs_df = documents(
        spark, zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    assert_equals_brute_force(
        substrings.remove_duplicate_substrings(docs_df, window, group_size, waves=2),
        window,
    )


def test_groups_share_tasks_above_shuffle_partition_limit(spark, monkeypatch):
    empty_prefixes = np.empty((3, 0), np.int64)
    partitioner = substrings.SuffixPartitioner(1 << 27, *empty_prefixes)
    monkeypatch.setattr(substrings, "partition_tree", lambda *_: partitioner)
    monkeypatch.setattr(substrings, "MAX_TASKS", 4)
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(i, 10)} {generate_text(i % 3, 30)}")
            for i in range(3, 12)
        ],
    )
    assert_equals_brute_force(
        substrings.remove_duplicate_substrings(docs_df, waves=2), 20
    )


def test_hot_prefixes_and_windows_are_spread_over_groups(spark):
    prefix = generate_text(0, 15)
    texts = [f"{prefix} {generate_text(seed, 5)}" for seed in range(3000)] + [
        generate_text(1, 20)
    ] * 3000
    docs_df = documents(spark, enumerate(texts)).select("text", *key_columns())
    with Scratch(spark, "test") as scratch:
        partitioner = substrings.partition_tree(docs_df, 20, 256, 1, scratch)
    batch = pa.concat_batches(docs_df.toArrow().to_batches())
    group_ids, _ = partitioner.deal(substrings.Suffixes(batch, 20))
    assert np.bincount(group_ids).max() < 2 * 256


@pytest.mark.parametrize("place", range(substrings.TREE_DEPTH - 1))
def test_branch_label_collisions_are_not_treated_as_duplicates(place):
    prefix = "same " * place
    suffix = " same" * (substrings.TREE_DEPTH - 1 - place)
    texts = [f"{prefix}{number}{suffix}" for number in [*range(300_000), 7]]
    suffixes = substrings.Suffixes(
        pa.record_batch({"text": texts}), substrings.TREE_DEPTH
    )
    paths = suffixes.paths(np.arange(len(texts)))
    assert len(np.unique(paths[paths.dtype.names[place]])) < 300_000
    duplicate_indices, _ = substrings.find_full_depth_nodes(paths)
    assert sorted(duplicate_indices) == [7, 300_000]


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    text = generate_text(0, 25)
    other_text = generate_text(1, 25)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, f"x {other_text}"),
        (4, f"y {other_text}"),
    ]
    result_df = substrings.remove_duplicate_substrings(documents(spark, rows), waves=1)
    removed_counts = (
        result_df.select("doc_id", "n_removed").orderBy("doc_id", "n_removed").collect()
    )
    assert removed_counts == [(None, 25), (3, 0), (3, 0), (4, 0), (4, 25)]


def test_suffix_tree_receives_only_suffixes_near_duplicates(spark, monkeypatch):
    original_fn = substrings._later_occurrences
    suffix_counts = []

    def spy_later_occurrences(texts_df, window, *args):
        batch = pa.concat_batches(texts_df.toArrow().to_batches())
        suffix_counts.append(len(substrings.Suffixes(batch, window)))
        return original_fn(texts_df, window, *args)

    monkeypatch.setattr(substrings, "_later_occurrences", spy_later_occurrences)
    texts = [generate_text(seed, 500) for seed in range(1, 20)]
    texts += [
        f"{generate_text(seed, 500)} {generate_text(0, 30)} {generate_text(seed + 1, 500)}"
        for seed in (20, 30)
    ]
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, enumerate(texts)), waves=1
    )
    assert_equals_brute_force(result_df, 20)
    assert 2 * 11 <= sum(suffix_counts) < 2 * 40


def test_final_join_does_not_shuffle_text_column(spark, capsys):
    docs_df = documents(spark, [(i, generate_text(i % 2, 30)) for i in range(4)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        substrings.remove_duplicate_substrings(docs_df, waves=1).explain("formatted")
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert "text#" not in exchange_input


@pytest.mark.parametrize("window", [2, 7, 20])
def test_detects_window_length_duplicate_at_any_offset(spark, window):
    def make_unique_text(prefix: str, length: int) -> str:
        return " ".join(f"{prefix}-{i}" for i in range(length))

    texts = [
        f"{make_unique_text(f'a{i}', i % 23)} {make_unique_text(f'b{i // 2}', window)} "
        + make_unique_text(f"c{i}", i % 5)
        for i in range(400)
    ]
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, enumerate(texts)), window, waves=1
    )
    assert_equals_brute_force(result_df, window)


def test_hot_anchor_rows_get_distinct_shuffle_keys(spark):
    docs_df = documents(spark, enumerate([generate_text(0, 20)] * 3000)).select(
        "text", *key_columns()
    )
    is_shared, _, _, shuffle_keys, _ = build_anchor_rows(
        pa.concat_batches(docs_df.toArrow().to_batches()), 20
    )
    assert is_shared.all()
    assert len(set(shuffle_keys)) == len(shuffle_keys) == 3000


def test_preserves_edge_case_rows_and_extra_columns(spark):
    text = generate_text(0, 25)
    rows = [
        (None, None),
        (None, None),
        (1, None),
        (1, ""),
        (2, text),
        (2, text),
        (None, text),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "7 AS doc_key", "NULL AS anchors", "1 AS `a b`"
    )
    result_df = substrings.remove_duplicate_substrings(docs_df, waves=1)
    assert result_df.dtypes[:-4] == docs_df.dtypes
    assert sorted(map(str, result_df.select(docs_df.columns).collect())) == sorted(
        map(str, docs_df.collect())
    )
    assert result_df.filter("n_removed > 0").select(
        "doc_id", "n_removed"
    ).collect() == [(None, 25)]
    assert substrings.remove_duplicate_substrings(docs_df.limit(0), waves=1).isEmpty()
