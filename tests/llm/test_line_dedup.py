import random
from itertools import groupby
from os.path import commonprefix

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)
from tillcast.llm import queries
from tillcast.llm.frames import scratch_tables
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.suffix_array import suffix_array
from tillcast.session import local_table


def reference_line_dedup(texts, min_lines=2, min_chars=100):
    """Remove previously seen line runs that meet a threshold, by brute force. Return (text, removed runs) pairs."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank, duplicates = [
            line_no for line_no, line in enumerate(lines) if words(line)
        ], set()
        for start in range(len(nonblank)):
            runs = [
                tuple(lines[line_no] for line_no in nonblank[start:end])
                for end in range(start + 1, len(nonblank) + 1)
            ]
            for run in runs:
                if run in seen and (
                    len(run) >= min_lines or len(run) == 1 and len(run[0]) >= min_chars
                ):
                    duplicates.update(range(start, start + len(run)))
            seen.update(runs)
        removed_runs = [
            list(group)
            for is_duplicate, group in groupby(
                range(len(nonblank)), duplicates.__contains__
            )
            if is_duplicate
        ]
        removed_lines = {
            line_no
            for run in removed_runs
            for line_no in range(nonblank[run[0]], nonblank[run[-1]] + 1)
        }
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        results.append((cleaned_text, [(run[0], run[-1] + 1) for run in removed_runs]))
    return results


def collect_results(cleaned_df):
    return [
        (row.text, list(map(tuple, row.removed_runs)))
        for row in cleaned_df.orderBy("doc_id").collect()
    ]


@pytest.mark.usefixtures("all_keys_hot")
def test_suffix_array_order_and_lcp_match_brute_force(spark):
    rng = random.Random(0)
    long_seq = rng.choices(range(3), k=70)
    sequences = [
        long_seq,
        long_seq[:67],
        long_seq[3:],
        [1] * 20,
        [0],
        *(rng.choices(range(2), k=size) for size in range(1, 19)),
    ]
    symbols = [
        {
            "owner": seq_id,
            "offset": offset,
            "name": symbol,
            "length": len(seq),
            "left": len(seq) - offset,
        }
        for seq_id, seq in enumerate(sequences)
        for offset, symbol in enumerate(seq)
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), scratch_tables() as materialize:
        symbols_df = materialize(
            local_table(
                spark,
                symbols,
                "owner long, offset int, name long, length long, left int",
            )
        )
        actual = (
            suffix_array(symbols_df, ["owner"], materialize).orderBy("place").collect()
        )
    suffixes = sorted(
        (sequences[row["owner"]][row["offset"] :], row["owner"], row["offset"])
        for row in symbols
    )
    lcp = [
        0,
        *(
            len(commonprefix([previous[0], current[0]]))
            for previous, current in zip(suffixes, suffixes[1:])
        ),
    ]
    assert [(row.place, row.owner, row.offset, row.common) for row in actual] == [
        (rank, seq_id, offset, lcp[rank])
        for rank, (_, seq_id, offset) in enumerate(suffixes)
    ]


@pytest.mark.parametrize("min_lines", [2, 4])
@pytest.mark.usefixtures("all_keys_hot")
def test_line_dedup_matches_reference_on_random_texts(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " \t",
        "é" * 99,
        "é" * 100,
        generate_text(0, 60),
        *(f"line {i}" for i in range(24 // min_lines)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 15))) for _ in range(60)]
    texts += [*texts[:10], "same\n" * 14, "a\nb\n" * 6]
    with settings(spark, LARGE_DATA_CONF):
        assert collect_results(
            remove_repeated_lines(documents(spark, texts), min_lines)
        ) == reference_line_dedup(texts, min_lines)


def test_query_matches_reference_on_full_corpus(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    cleaned_df = queries.repeated_line_removal(spark, sf_dir)
    assert collect_results(cleaned_df) == reference_line_dedup(
        row["text"] for row in sorted(stored(sf_dir), key=lambda row: row["doc_id"])
    )
    assert "Python" not in get_executed_plan(cleaned_df)


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_DOCS[-1][1]
    overlapping_rows = [
        (40, f"intro\n{long_text}\n\nend"),
        (None, f"{generate_text(6, 80)}\nown"),
    ]
    cleaned_df = remove_repeated_lines(
        add_conflicting_columns(documents(spark, [*EDGE_CASE_DOCS, *overlapping_rows]))
    )
    expected = [
        *(row[:2] for row in EDGE_CASE_DOCS),
        (40, "intro\n\nend"),
        (None, "own"),
    ]
    assert collect_sorted_tuples(
        cleaned_df.select("doc_id", "text", "position", "`a.b`")
    ) == sorted(((*row, "mine", "mine") for row in expected), key=repr)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
