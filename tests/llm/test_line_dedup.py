import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm.line_dedup import dedup_lines, drop_duplicate_lines
from txnlake.llm.patience import IndexedSequence, align


def longest_common_subsequence(old, new):
    lengths = [0] * (len(new) + 1)
    for old_item in old:
        prev_lengths = lengths[:]
        for j, new_item in enumerate(new):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if old_item == new_item
                else max(lengths[j], prev_lengths[j + 1])
            )
    return lengths[-1]


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_elements_in_order(old, new):
    pairs = align(IndexedSequence(old), IndexedSequence(new))
    assert all(old[i] == new[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_of_unique_elements_is_longest_common_subsequence(old, new):
    assert len(
        align(IndexedSequence(old), IndexedSequence(new))
    ) == longest_common_subsequence(old, new)


def test_aligns_repeated_elements_adjacent_to_unique_anchor():
    assert align(IndexedSequence("x}A}y"), IndexedSequence("z}A}w")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_removes_aligned_blocks_from_later_document_only(spark, either_join):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "p\nq"),
        (3, "d\nown\n a\r\nb\n\nc\nq"),
        (4, "alone\nalone"),
        (None, "own\nlast"),
    ]
    assert collect_sorted_rows(
        dedup_lines(table(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
        "copied_from",
    ) == [
        (1, "a\nb\nc\nd", [], []),
        (2, "p\nq", [], []),
        (3, "d\nown\n", [2, 3, 5, 6], [1, 2]),
        (4, "alone\nalone", [], []),
        (None, "last", [0], [3]),
    ]


def test_keeps_short_boilerplate_but_removes_duplicate_documents_and_long_passages(
    spark, either_join
):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    bodies = [generate_text(rng, 200) for _ in range(60)]
    boilerplate_rows = [(n, f"Accept cookies\n{bodies[n]}") for n in range(30)]
    passage_rows = [(n, f"{bodies[n]}\n{passage}") for n in range(30, 60)]
    duplicate_rows = [(n, "short\ncopy") for n in range(60, 120)]
    expected = [
        *boilerplate_rows,
        passage_rows[0],
        *[(n, bodies[n]) for n in range(31, 60)],
        duplicate_rows[0],
    ]
    deduped_df = drop_duplicate_lines(
        table(spark, boilerplate_rows + passage_rows + duplicate_rows)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sorted(
        expected, key=repr
    )


def test_removes_passages_repeated_or_reordered_in_earliest_documents(spark):
    rng = random.Random(4)
    rows, expected = [], {}

    def add_document(expected_lines, *lines):
        expected[len(rows)] = "\n".join(expected_lines)
        rows.append((len(rows), "\n".join(lines)))

    for num_docs in (5, 40):
        repeated_block, menu, short_block, long_block = (
            f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for _ in range(4)
        )
        long_block += f"\n{generate_text(rng, 60)}"
        for n in range(num_docs):
            a, b, c, d, e, f, g, h = (
                f"{name} {n} of {num_docs}" for name in "abcdefgh"
            )
            lines = (
                [a, repeated_block, b, repeated_block, c]
                if n < 2
                else [a, repeated_block, b, c]
            )
            add_document(lines if n < 2 else [a, b, c], *lines)
            lines = [d, menu, e, menu, f]
            add_document(lines if n < 2 else [d, e, f], *lines)
            lines = (
                [g, long_block, short_block, h]
                if n == 0
                else [g, short_block, long_block, h]
            )
            add_document({0: lines, 1: [g, short_block, h]}.get(n, [g, h]), *lines)
    assert dict(drop_duplicate_lines(table(spark, rows)).collect()) == expected


def test_line_frequency_ignores_repeats_within_document(spark):
    rng = random.Random(6)
    bodies = [generate_text(rng, 60) for _ in range(20)]
    rows = [(n, f"A rare line\n{body}") for n, body in enumerate(bodies)]
    rows[0] = (0, f"{rows[0][1]}\nA rare line\nA rare line")
    assert dict(drop_duplicate_lines(table(spark, rows)).collect()) == dict(
        enumerate([rows[0][1], *bodies[1:]])
    )


def test_consecutive_frequent_lines_form_passage_regardless_of_source_document(spark):
    rng = random.Random(7)
    block = [f"line {n} ".ljust(40, "x") for n in range(5)]
    bodies = [generate_text(rng, 200) for _ in range(36)]
    source_rows = [(n, f"{bodies[n]}\n{block[n]}") for n in range(5)]
    passage_rows = [(n, "\n".join([bodies[n], *block])) for n in range(5, 35)]
    split_passage_row = (35, "\n".join([*block[:2], bodies[35], *block[2:]]))
    deduped_df = drop_duplicate_lines(
        table(spark, [*source_rows, *passage_rows, split_passage_row])
    )
    assert dict(deduped_df.collect()) == dict(
        [*source_rows, *[(n, bodies[n]) for n in range(5, 35)], split_passage_row]
    )


def test_removed_lines_match_pairwise_alignment(spark, either_join):
    rng = random.Random(5)
    texts = [
        list(map(str, rng.choices(range(40), k=rng.randint(1, 12)))) for _ in range(400)
    ]
    texts += [
        list(map(str, rng.choices(range(40, 70), k=rng.randint(1, 12))))
        for _ in range(40)
    ]
    docs_by_line = {
        line: [n for n, lines in enumerate(texts) if line in lines]
        for line in set().union(*texts)
    }
    removed = [set() for _ in texts]
    sources = [set() for _ in texts]

    def remove_aligned_lines(n, positions, source_id, source_positions):
        old = [texts[source_id][pos] for pos in source_positions]
        new = [texts[n][pos] for pos in positions]
        for _, match in align(IndexedSequence(old), IndexedSequence(new)):
            removed[n].add(positions[match])
            sources[n].add(source_id)

    def get_remaining_positions(n, line):
        return [
            pos
            for pos, doc_line in enumerate(texts[n])
            if doc_line == line and pos not in removed[n]
        ]

    for n, lines in enumerate(texts):
        for source_id in {docs_by_line[line][0] for line in lines} - {n}:
            remove_aligned_lines(
                n, range(len(lines)), source_id, range(len(texts[source_id]))
            )
        rare_lines = [
            line
            for line in lines
            if len(docs_by_line[line]) <= 20 and get_remaining_positions(n, line)
        ]
        for source_id in {
            doc_id for line in rare_lines for doc_id in docs_by_line[line] if doc_id < n
        }:
            remove_aligned_lines(
                n, range(len(lines)), source_id, range(len(texts[source_id]))
            )
    while any(docs_by_line.values()):
        docs_by_line = {
            line: [n for n in doc_ids[1:] if get_remaining_positions(n, line)]
            for line, doc_ids in docs_by_line.items()
        }
        pairs = {}
        for line, doc_ids in docs_by_line.items():
            for n in doc_ids[1:]:
                new, old = pairs.setdefault((n, doc_ids[0]), ([], []))
                new += get_remaining_positions(n, line)
                old += get_remaining_positions(doc_ids[0], line)[
                    : len(get_remaining_positions(n, line))
                ]
        for (n, source_id), (new, old) in pairs.items():
            remove_aligned_lines(n, sorted(new), source_id, sorted(old))
    expected = [(n, sorted(removed[n]), sorted(sources[n])) for n in range(len(texts))]
    result = dedup_lines(
        table(spark, list(enumerate(map("\n".join, texts)))), passage_bytes=1
    )
    assert collect_sorted_rows(
        result, "doc_id", "removed_lines", "copied_from"
    ) == sorted(expected, key=repr)


def test_scales_linearly_for_long_documents_with_many_candidate_pairs(spark):
    num_lines = 20_000
    book, notes = (
        [f"{prefix} {n}" for n in range(num_lines)] for prefix in ("verse", "note")
    )
    excerpt_rows = [(n + 1, f"{book[n]}\n{notes[n]}") for n in range(num_lines)]
    all_notes_row = (num_lines + 1, "\n".join(["All notes", *notes]))
    deduped_df = drop_duplicate_lines(
        table(spark, [(0, "\n".join(book)), *excerpt_rows, all_notes_row])
    )
    assert dict(deduped_df.collect()) == dict(
        enumerate(["\n".join(book), *notes, "All notes"])
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "\n".join(map(str, range(30_000)))
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (20, long_text), (21, f"new\n{long_text}")])
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sorted(
        [*EDGE_CASE_ROWS, (20, long_text), (21, "new")], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []
