"""Tests for chaining and alignment against quadratic reference implementations, and for passage deduplication."""

import hashlib
import random
import re
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.batches import flat_map_groups
from quayside.llm.passages.alignment import align, may_align, align_across_runs
from quayside.llm.passages.candidates import (
    SeededText,
    SeedConfig,
    find_maximal_matches,
    get_candidate_match_mask,
)
from quayside.llm.passages.chaining import (
    GAP_COST,
    Match,
    compute_chain_scores,
    extract_chains,
)
from quayside.llm.passages.dedup import (
    MatchConfig,
    remove_repeated_passages,
    find_candidate_chains,
)
from quayside.llm.passages.sharing import filter_repeated_seeds, with_sources
from quayside.llm.storage import MultiPassRunner
from quayside.sources.files import list_visible_names
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    perturb_text,
    make_cjk_text,
    make_prose,
    sample,
)

POSITIONS = st.integers(0, 12).map(lambda i: i * 101)
REPEATED_RUNS = st.lists(
    st.tuples(st.integers(2, 6), st.integers(1, 60)), min_size=1, max_size=6
).map(lambda runs: np.repeat(*zip(*runs)).astype(np.uint64))


@given(st.sets(st.builds(Match, POSITIONS, POSITIONS, st.just(37)), max_size=25))
@settings(deadline=None, database=None)
def test_chain_scores_match_quadratic_reference(match_set):
    matches = sorted(match_set, key=lambda match: (match.start, -match.source_start))
    expected = []
    for x, y, length in matches:
        predecessor_scores = (
            score - GAP_COST * (x - a + y - b)
            for (a, b, _), score in zip(matches, expected)
            if a < x and b < y
        )
        expected.append(length + max([0, *predecessor_scores]))
    assert compute_chain_scores(matches)[0] == pytest.approx(expected)
    assert sorted(
        match for chain in extract_chains(matches) for match in chain
    ) == sorted(match_set)


@given(
    st.dictionaries(st.integers(1, 59), st.sampled_from(["", "x", "x y"]), max_size=20)
)
@settings(deadline=None, database=None)
def test_extension_reports_edit_distance_and_meets_min_identity(replacements):
    source = make_prose(1, 60).split()
    words = " ".join(replacements.get(i, word) for i, word in enumerate(source)).split()
    (alignment,) = align(words, source, [(0, 0)], 0.8)
    assert alignment.edits == edit_distance(
        words[: alignment.end], source[: alignment.source_end]
    )
    assert alignment.identity >= 0.8


def test_extension_skips_search_over_words_missing_from_source():
    comparisons = []

    class NeverEqualStr(str):
        __hash__ = str.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return False

    run = ["la"] * 150
    padding = [NeverEqualStr(f"own{i}") for i in range(20)]
    source_padding = [f"other{i}" for i in range(20)]
    assert list(
        align(
            padding + run + padding,
            source_padding + run + source_padding,
            [(30, 30)],
            0.8,
        )
    ) == [(20, 170, 20, 170, 0)]
    assert len(comparisons) <= 2


def test_extension_skips_search_when_next_words_are_disjoint():
    comparisons = []

    class SpyStr(str):
        __hash__ = str.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return str.__eq__(self, other)

    run = ["la"] * 60
    first = [SpyStr("do")] * 60
    second = ["re"] * 60
    assert list(align(run + first + second, run + second + first, [(0, 0)], 0.8)) == [
        (0, 60, 0, 60, 0)
    ]
    assert not comparisons


@pytest.mark.parametrize(
    "changed, expected", [(7, (0, 127, 0, 127, 7)), (8, (0, 60, 0, 60, 0))]
)
def test_extension_tolerates_up_to_seven_consecutive_substitutions(changed, expected):
    source = [f"word{i}" for i in range(120 + changed)]
    assert list(
        align(
            [*source[:60], *["changed"] * changed, *source[-60:]], source, [(0, 0)], 0.8
        )
    ) == [expected]


@given(*[st.lists(st.integers(1, 2), max_size=30)] * 2)
@settings(deadline=None, database=None)
def test_maximal_matches_agree_with_brute_force(words, source):
    pairs = product(range(len(words)), range(len(source)))
    starts = [
        (i, j) for i, j in pairs if not (i and j and words[i - 1] == source[j - 1])
    ]
    runs = [(i, j, len(commonprefix([words[i:], source[j:]]))) for i, j in starts]
    matches = find_maximal_matches(
        np.array(words, np.uint64), np.array(source, np.uint64), MatchConfig().seeding
    )
    assert sorted(matches) == [run for run in runs if run[2] >= 4]


@pytest.mark.parametrize(
    "beyond, expected", [(15, (19, 79, 19, 79, 0)), (17, (0, 102, 0, 102, 8))]
)
def test_extension_crosses_mismatches_only_if_further_matches_offset_penalty(
    beyond, expected
):
    source = [f"word{i}" for i in range(68 + 2 * beyond)]
    words = [
        *source[:beyond],
        *["changed"] * 4,
        *source[beyond + 4 : -beyond - 4],
        *["changed"] * 4,
        *source[-beyond:],
    ]
    assert list(align(words, source, [(40, 40)], 0.8)) == [expected]


def test_removes_duplicate_passages_and_preserves_other_text(spark, many_tasks):
    passage = make_prose(1, 120)
    short_passage = make_prose(2, 50)
    long_passage = make_prose(3, 30_000)
    # Each case is (doc_id, text, *passages expected to be removed).
    cases = [
        (1, make_prose(2, 30)),
        (2, " ".join(short_passage.split()[20:])),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    cases += [
        (10, f"{passage} {long_passage}"),
        (10, f"{passage} {long_passage}"),
        (11, short_passage),
        (None, f"¡{short_passage}!", short_passage),
    ]
    cases += [(12, f"{make_prose(4, 60)} " * 3), (13, make_prose(1, 49))]
    cases += [(14, "la " * 20_000), (15, "la " * 30_000 + "la", "la " * 30_000 + "la")]
    with_insertion = " ".join(
        [*passage.split()[:40], make_prose(5, 10), *passage.split()[40:80]]
    )
    for i, duplicate in enumerate(
        [
            short_passage,
            passage.upper(),
            perturb_text(passage, 15),
            with_insertion,
            perturb_text(long_passage, 40),
        ]
        * 2
    ):
        cases.append(
            (
                20 + i,
                f"𝒵 {make_prose(100 + i, 31)}: {duplicate}. {make_prose(200 + i, 30)}",
                duplicate,
            )
        )
    cases.append((40, f"{short_passage} | {passage}", short_passage, passage))
    cjk_passage = make_cjk_text(1, 80)
    cases += [
        (50, cjk_passage),
        (51, make_cjk_text(2, 30) + cjk_passage + make_cjk_text(3, 30), cjk_passage),
    ]

    result = remove_repeated_passages(
        make_documents(spark, [case[:2] for case in cases])
    ).collect()
    expected = [
        (doc_id, re.sub("|".join(removed) or "^$", "", text or ""))
        for doc_id, text, *removed in cases
    ]
    assert_same_rows([(row.doc_id, row.text) for row in result], expected)
    (spans,) = (row.passages for row in result if row.doc_id == 40)
    assert [span[2:] for span in spans[:2]] == [
        (11, 0, len(short_passage), 1.0),
        (10, 0, len(passage), 1.0),
    ]


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    texts = []
    for seed in range(40):
        words = make_prose(seed, 50 + seed % 2 * 10).split()
        texts += [
            " ".join([*words[:45], make_prose(100 + seed, 30)]),
            " ".join([make_prose(200 + seed, 30), *words[-45:]]),
        ]
        texts += [" ".join([f"before{i}", *words, f"after{i}"]) for i in range(2)]
    expected, seen = [], set()
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
        seen.update(windows)
    result = remove_repeated_passages(
        make_documents(spark, list(enumerate(texts)))
    ).collect()
    assert sorted((row.doc_id, row.text.split()) for row in result) == expected


@pytest.mark.parametrize("rare_holders", [MatchConfig().rare_holders, 2, 1])
def test_removes_near_duplicates_down_to_min_identity(spark, rare_holders):
    rows, expected = [], []
    for seed in range(60):
        edit_interval, source = (
            5 + seed % 6,
            make_prose(seed, (5 + seed % 6) * 11 - 1).split(),
        )
        near_duplicate = [
            f"changed{seed}" if i % edit_interval == edit_interval - 1 else word
            for i, word in enumerate(source)
        ]
        assert 5 * edit_distance(near_duplicate, source) <= len(near_duplicate)
        fragments = (
            [source[i : i + 30] for i in range(0, len(source), 15)]
            if seed >= 30
            else []
        )
        for words in (*fragments, source, near_duplicate):
            expected.append(
                (len(rows), "" if words is near_duplicate else " ".join(words))
            )
            rows.append((len(rows), " ".join(words)))
    result = remove_repeated_passages(
        make_documents(spark, rows), MatchConfig(rare_holders=rare_holders)
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in result], expected)


def test_aligns_passage_with_edits_clustered_at_both_ends():
    source = make_prose(1, 50).split()
    words = [
        "changed" if 4 <= i < 9 or 41 <= i < 46 else word
        for i, word in enumerate(source)
    ]
    assert list(
        align_across_runs(words, source, [(0, 0, 4), (9, 9, 32), (46, 46, 4)], 50, 0.8)
    ) == [(0, 50, 0, 50, 10)]


@given(*[st.lists(st.sampled_from("abc"), max_size=12)] * 2)
@settings(deadline=None, database=None)
def test_gap_cost_between_runs_equals_edit_distance(gap, source_gap):
    run = make_prose(1, 25).split()
    runs = [(0, 0, 25), (25 + len(gap), 25 + len(source_gap), 25)]
    (alignment,) = align_across_runs(
        run + gap + run, run + source_gap + run, runs, 50, 0.8
    )
    assert alignment.edits == edit_distance(gap, source_gap)


def test_alignment_boundary_seeds_pass_density_filter():
    seed_config = MatchConfig().seeding
    rng = random.Random(1)
    assert seed_config.width == 4
    for _ in range(300):
        source = np.arange(1, 100, dtype=np.uint64)
        replacements = [
            rng.choices([[word], [], [0], [word, 0]], [15, 1, 1, 1])[0]
            for word in source.tolist()
        ]
        words = np.array(sum(replacements, []), np.uint64)
        positions = np.flatnonzero(
            np.isin(seed_config.seeds(words), seed_config.seeds(source))
        )
        anchors = sorted(
            match[:2] for match in find_maximal_matches(words, source, seed_config)
        )
        for alignment in align(words.tolist(), source.tolist(), anchors, 0.8):
            if alignment.end - alignment.start >= 50:
                assert {alignment.start, alignment.end - 4} <= set(
                    positions[seed_config.is_dense(positions, 50)]
                )


def test_shared_word_prefilter_has_no_false_negatives():
    rng = random.Random(2)
    source = np.arange(1, 56, dtype=np.uint64)
    n_passages = 0
    for _ in range(500):
        replacements = [
            rng.choices([[word], [], [0], [word, 0]], [12, 1, 1, 1])[0]
            for word in source.tolist()
        ]
        words = np.array(sum(replacements, []), np.uint64)
        if len(words) >= 50 and 5 * edit_distance(
            words.tolist(), source.tolist()
        ) <= max(len(words), len(source)):
            assert may_align(words, source, 50, 0.8)
            n_passages += 1
    assert n_passages > 100
    assert not may_align(np.repeat([1, 2, 3], 17), np.repeat([1, 4, 3], 17), 50, 0.8)


def test_flat_map_groups_streams_large_groups_in_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    headers_df = spark.createDataFrame(
        [(0, "many"), (0, "many"), (1, "one"), (2, "none")], "key long, name string"
    )
    members_df = spark.range(101).selectExpr("id DIV 100 AS key", "-id AS value")

    def summarize_group(key, name, batches):
        batch_values = [batch["value"].to_pylist() for batch in batches]
        yield key, name, sum(batch_values, []), max(map(len, batch_values))

    output_schema = "key long, name string, members array<long>, at_once int"
    result = flat_map_groups(
        headers_df, members_df, "key", summarize_group, output_schema, order=["value"]
    ).collect()
    assert sorted(result) == [
        (0, "many", list(range(-99, 1)), 7),
        (1, "one", [-100], 1),
    ]


def test_flat_map_groups_keeps_null_arrays_only_in_header_rows(spark, monkeypatch):
    headers_df = spark.createDataFrame(
        [(0, ["a", "b"]), (1, None)], "key long, names array<string>"
    )
    members_df = spark.range(10).selectExpr("id % 2 AS key", "id AS value")
    arrow_inputs = []
    original = type(headers_df).mapInArrow
    monkeypatch.setattr(
        type(headers_df),
        "mapInArrow",
        lambda df, *args: arrow_inputs.append(df) or original(df, *args),
    )

    def summarize_group(key, names, batches):
        yield key, names, sum(map(len, batches))

    result = flat_map_groups(
        headers_df,
        members_df,
        "key",
        summarize_group,
        "key long, names array<string>, members int",
    )
    assert sorted(result.collect()) == [(0, ["a", "b"], 5), (1, None, 5)]
    assert arrow_inputs[0].filter("head.names IS NULL").count() == 1


def test_finds_all_sources_across_batches_and_cleans_up_intermediate_data(
    spark, configure, own_scratch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    words = make_prose(1, 59).split()
    rows = [
        (n, " ".join(f"own{n}" if i % 6 == 5 else word for i, word in enumerate(words)))
        for n in range(20)
    ]
    result = remove_repeated_passages(make_documents(spark, rows)).collect()
    sources_by_doc = {
        row.doc_id: [passage.source_doc_id for passage in row.passages]
        for row in result
    }
    assert sources_by_doc == {doc_id: list(range(doc_id)) for doc_id, _ in rows}
    assert [name.split("-")[1] for name in list_visible_names(spark, own_scratch)] == [
        "passages",
        "passages",
    ]


def test_matches_and_excerpts_are_shuffled_in_multiple_passes(
    spark, monkeypatch, own_scratch
):
    words = make_prose(1, 59).split()
    rows = [
        (n, " ".join(f"own{n}" if i % 6 == 5 else word for i, word in enumerate(words)))
        for n in range(20)
    ]
    other_words = make_prose(2, 59).split()
    rows += [
        (
            n,
            " ".join(
                f"own{n}" if i % 6 == 5 else word for i, word in enumerate(other_words)
            ),
        )
        for n in (20, 21)
    ]
    shuffle_row_counts = {"seed": [], "excerpt": []}

    def spy_flat_map_groups(headers_df, members_df, *args, **kwargs):
        shuffle_row_counts[
            "seed" if "seed" in members_df.columns else "excerpt"
        ].append(members_df.count())
        return flat_map_groups(headers_df, members_df, *args, **kwargs)

    monkeypatch.setattr(
        "quayside.llm.passages.candidates.flat_map_groups", spy_flat_map_groups
    )
    monkeypatch.setattr(
        "quayside.llm.passages.dedup.flat_map_groups", spy_flat_map_groups
    )
    monkeypatch.setattr(
        MultiPassRunner, "count", lambda _, shuffled_bytes: 2 if shuffled_bytes else 1
    )
    result = remove_repeated_passages(
        make_documents(spark, rows), MatchConfig(rare_holders=2)
    ).collect()

    sources_by_doc = {
        row.doc_id: [passage.source_doc_id for passage in row.passages]
        for row in result
    }
    assert sources_by_doc == {
        doc_id: list(range(doc_id // 20 * 20, doc_id)) for doc_id, _ in rows
    }
    assert all(
        max(counts) < 0.8 * sum(counts) for counts in shuffle_row_counts.values()
    )
    assert [name.split("-")[1] for name in list_visible_names(spark, own_scratch)] == [
        "passages",
        "passages",
    ]


@pytest.mark.parametrize("rare_holders", [MatchConfig().rare_holders, 2])
def test_finds_all_sources_without_pairwise_row_explosion(
    spark, configure, monkeypatch, rare_holders
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    words, row_counts = make_prose(1, 59).split(), []
    rows = [
        (n, " ".join(f"own{n}" if i % 6 == 5 else word for i, word in enumerate(words)))
        for n in range(60)
    ]

    def spy_flat_map_groups(headers_df, members_df, *args, **kwargs):
        row_counts.append(members_df.count())
        return flat_map_groups(headers_df, members_df, *args, **kwargs)

    monkeypatch.setattr(
        "quayside.llm.passages.candidates.flat_map_groups", spy_flat_map_groups
    )
    monkeypatch.setattr(
        "quayside.llm.passages.candidates.BLOCK_HOLDERS", 20, raising=False
    )
    monkeypatch.setattr("quayside.llm.passages.candidates.MAX_CELLS", 400)
    result = remove_repeated_passages(
        make_documents(spark, rows), MatchConfig(rare_holders=rare_holders)
    ).collect()

    sources_by_doc = {
        row.doc_id: [passage.source_doc_id for passage in row.passages]
        for row in result
    }
    assert sources_by_doc == {doc_id: list(range(doc_id)) for doc_id, _ in rows}
    n_shared_seeds, n_blocks = 20, 3
    assert sum(row_counts) <= len(rows) * n_shared_seeds * n_blocks


def test_drops_unique_seeds_and_streams_common_seeds_without_buffering(monkeypatch):
    monkeypatch.setattr("quayside.llm.passages.sharing.PACK_SEEDS", 3)
    seeds = [[7, 1, -2], [7, 7, 3], [-2, 7, 4]]
    batches = (
        pa.record_batch({"seed": [doc_seeds], "key": [[key] * 3]})
        for key, doc_seeds in enumerate(seeds)
    )
    actual = [
        sorted(zip(*batch.to_pydict().values()))
        for batch in filter_repeated_seeds(batches, 2)
    ]
    assert actual == [
        [],
        [(7, 0, True), (7, 1, True), (7, 1, True)],
        [(7, 2, True)],
        [(-2, 0, False), (-2, 2, False)],
    ]


@pytest.mark.parametrize("asked", [0, 1, 64])
def test_rare_seed_sources_are_earliest_occurrences_in_other_documents(
    monkeypatch, asked
):
    monkeypatch.setattr("quayside.llm.passages.sharing.PACK_SEEDS", 3)
    occurrences = [
        (7, None, 10, 0),
        (7, 2, 20, 1),
        (7, 1, 30, 3),
        (7, 1, 30, 2),
        (8, None, 10, 4),
        (8, None, 11, 5),
    ]
    input_batch = pa.record_batch(
        list(map(list, zip(*occurrences))), ["seed", "doc_id", "key", "place"]
    )
    actual = [
        row
        for batch in with_sources(input_batch, lambda _: asked)
        for row in batch.to_pylist()
    ]
    expected = (
        [(1, [30, 30], [2, 3]), (0, [30, 30, 20], [2, 3, 1]), (5, [10], [4])]
        if asked
        else []
    )
    assert [(row["place"], row["sources"], row["places"]) for row in actual] == [
        (position, sources[:asked], source_positions[:asked])
        for position, sources, source_positions in expected
    ]


def test_rare_seed_is_stored_per_occurrence_not_per_pair(spark, monkeypatch):
    words = make_prose(1, 59).split()
    row_counts = []
    original = MultiPassRunner.stored_by_number
    rows = [
        (n, " ".join(f"own{n}" if i % 6 == 5 else word for i, word in enumerate(words)))
        for n in range(30)
    ]

    def spy_stored_by_number(*args):
        stored_df = original(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(MultiPassRunner, "stored_by_number", spy_stored_by_number)
    result = remove_repeated_passages(make_documents(spark, rows)).collect()

    sources_by_doc = {
        row.doc_id: [passage.source_doc_id for passage in row.passages]
        for row in result
    }
    assert sources_by_doc == {doc_id: list(range(doc_id)) for doc_id, _ in rows}
    n_shared_seeds = 20
    assert max(row_counts) <= len(rows) * n_shared_seeds


def test_seed_density_is_computed_independently_per_group():
    seed_config = MatchConfig().seeding
    dense_positions = np.repeat(np.arange(47), 2)
    short_positions = np.repeat(np.arange(40), 2)
    groups = np.repeat([0, 1], [len(dense_positions), len(short_positions)])
    assert (
        seed_config.is_dense(
            np.append(dense_positions, short_positions), 50, groups
        ).tolist()
        == (groups == 0).tolist()
    )


def test_density_check_deduplicates_identical_seed_sets_without_changing_results(
    monkeypatch,
):
    seed_config = MatchConfig().seeding
    rng = random.Random(3)
    input_sizes = []
    original = SeedConfig.is_dense
    seeded_text = SeededText(make_prose(1, 200), None, None, seed_config)
    assumed_positions = np.arange(0, 190, 20)
    position_sets = [
        sorted(rng.sample([i for i in range(190) if i % 20], count))
        for count in (1, 5, 12, 20, 60)
    ]
    matches, expected = [], []
    for source, shared_positions in enumerate(position_sets * 100):
        positions = np.union1d(assumed_positions, shared_positions)
        matches += [(source, seeded_text.seeds[i], 0) for i in shared_positions]
        expected += np.isin(
            shared_positions, positions[seed_config.is_dense(positions, 50)]
        ).tolist()
    monkeypatch.setattr(
        SeedConfig,
        "is_dense",
        lambda *args: input_sizes.append(len(args[1])) or original(*args),
    )
    assert (
        get_candidate_match_mask(
            seeded_text, assumed_positions, np.array(matches), seed_config
        ).tolist()
        == expected
    )
    assert 0 < sum(expected) < len(expected)
    assert sum(input_sizes) < len(matches) / 20


@given(REPEATED_RUNS, REPEATED_RUNS)
@settings(deadline=None, database=None)
def test_chain_pruning_loses_no_passages_and_isolated_runs_do_not_extend(words, source):
    texts = (words.tolist(), source.tolist())
    candidates = find_candidate_chains(words, source, MatchConfig())
    isolated_by_chain = {tuple(chain): is_isolated for chain, is_isolated in candidates}
    all_chains = list(
        map(
            tuple,
            extract_chains(
                [
                    Match(*run)
                    for run in find_maximal_matches(
                        words, source, MatchConfig().seeding
                    )
                ]
            ),
        )
    )
    assert list(isolated_by_chain) == [
        chain for chain in all_chains if chain in isolated_by_chain
    ]
    for chain in all_chains:
        alignments = {
            *align(*texts, [run[:2] for run in chain], 0.8),
            *align_across_runs(*texts, chain, 50, 0.8),
        }
        if chain not in isolated_by_chain:
            assert all(alignment.end - alignment.start < 50 for alignment in alignments)
        elif isolated_by_chain[chain]:
            ((start, source_start, length),) = chain
            assert length >= 50
            assert alignments == {
                (start, start + length, source_start, source_start + length, 0)
            }


def test_short_repeated_word_run_yields_no_candidate_chains():
    words, source = (
        np.repeat(np.array([padding, 2, padding], np.uint64), [20, 49, 20])
        for padding in (3, 4)
    )
    assert len(find_maximal_matches(words, source, MatchConfig().seeding)) == 91
    assert find_candidate_chains(words, source, MatchConfig()) == []


def test_shuffle_budget_per_pass_matches_corpus_size(spark, monkeypatch):
    runner = MultiPassRunner(make_documents(spark, [(1, "é" * 50), (2, None)]))
    keys_df = spark.range(90)
    predicates = []
    assert runner.count(0) == runner.count(300) == 1
    monkeypatch.setattr("quayside.llm.storage.MIN_TURN_BYTES", 1)
    result = runner.stored(
        lambda predicate: predicates.append(predicate) or keys_df.filter(predicate),
        "id",
        300,
        "keys",
    )
    assert len(predicates) == 3
    assert sorted(row.id for row in result.collect()) == list(range(90))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_query_finds_all_exact_duplicates_and_flags_only_shared_text(spark, small_dir):
    rows = {
        row.doc_id: row for row in queries.substring_dedup(spark, small_dir).collect()
    }
    seen = set()
    assert any(row.n_passages for row in rows.values())
    for doc_id, text in sorted(sample(small_dir, "documents", "doc_id", "text")):
        words = re.findall(r"[^\W_]+", text.lower())
        long_ngrams, short_ngrams = (
            {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
            for size in (50, 6)
        )
        assert (
            bool(long_ngrams & seen)
            <= bool(rows[doc_id].n_passages)
            <= bool(short_ngrams & seen)
        )
        assert (
            rows[doc_id].kept_sha256 != hashlib.sha256(text.encode()).hexdigest()
        ) == bool(rows[doc_id].n_passages)
        seen |= long_ngrams | short_ngrams
