"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re
from itertools import product

from factorlake.llm import decontamination, queries
from factorlake.llm.decontamination import (
    OverlapConfig,
    benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tests.builders import rows, table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {} to work. How many more {} does {} walk than {} in a week?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 5, "miles", "miles", "Ann", "Tom"
)
PASSAGE = generate_text(1, 50)
SHORT = "Why is the sky so blue"
SUM = "12 + 7 * 3 - 19 / 4 + 88 - 6 * 21 = 5"
BENCHMARK = [
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, SHORT),
    (4, SUM),
    (5, None),
    (6, "a"),
    (None, generate_text(9, 30)),
]


def hidden(text):
    return f"{generate_text(2, 30)} {text} {generate_text(3, 30)}"


def test_flags_only_contaminated_documents():
    words = PASSAGE.split()
    cases = {
        BENCHMARK_QUESTION: (1, False),
        hidden(BENCHMARK_QUESTION.upper().replace(" ", " , \n")): (1, False),
        hidden(
            QUESTION_TEMPLATE.format(
                "Zoë", "1,200.5", "km", "Raj", "nine", "km", "km", "Raj", "Zoë"
            )
        ): (1, True),
        hidden(
            QUESTION_TEMPLATE.format(
                "Zoë", 4, "km", "Raj", 9, "hours", "cups", "Kim", "Lee"
            )
        ): (None, False),
        hidden(
            QUESTION_TEMPLATE.format("Zoë", 4, "km", "Zoë", 9, "km", "km", "Raj", "Raj")
        ): (None, False),
        hidden(
            "Tom sells 3 cups to Ann and buys 5 cups back. How many cups does Tom own in a week?"
        ): (None, False),
        hidden(" ".join(words[10:23])): (2, False),
        hidden(" ".join(words[10:22])): (None, False),
        hidden(" ".join([*words[1:10], "inserted", *words[10:20]])): (2, False),
        " ".join(words[1:8]): (None, False),
        " ".join(words[8:16]): (None, False),
        hidden(SHORT.lower()): (3, False),
        hidden(SUM): (4, False),
        hidden("1 2 3 4 5 6 7 8 9 10 11 12 13 14"): (None, False),
        generate_text(4, 300_000) + " " + PASSAGE: (2, False),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, False)),
        "a": (6, False),
    }
    flagged_df = flag_contamination(
        with_conflicting_columns(documents(cases), "item_id", "key", "n"),
        table(ITEMS_SCHEMA, BENCHMARK),
    )
    assert rows(flagged_df, "doc_id", "contaminated", "item_id", "reparameterised") == [
        (doc_id, item_id is not None, item_id, reparameterised)
        for doc_id, (item_id, reparameterised) in enumerate(cases.values())
    ]


def test_handles_short_cjk_and_reformatted_items_and_null_ids():
    discount_template = "A shirt costs {} and is sold at a discount of {} today. What is the price after the discount?"
    chinese_template = "小明有{}个苹果，他给了小红两个，还剩下多少个苹果？"
    items = [
        "Who wrote Moby Dick?",
        "What is the capital of France?",
        discount_template.format("$25", "20%"),
        chinese_template.format(5),
    ]
    cases = [
        (None, hidden("who wrote Moby Dick"), True, 0, False, True),
        (
            1,
            "Who wrote Oliver Twist? And what is the capital of Peru?",
            False,
            None,
            False,
            False,
        ),
        (2, hidden(items[1]), True, 1, False, False),
        (
            3,
            discount_template.format("25 dollars", "20 percent"),
            True,
            2,
            False,
            False,
        ),
        (4, discount_template.format("€31", "five percent"), True, 2, True, False),
        (5, f"今天的作业是{items[3]}请回答。", True, 3, False, False),
        (6, chinese_template.format(12), True, 3, True, False),
        (7, "小明有5个朋友，他们都喜欢吃苹果。", False, None, False, False),
        (8, hidden(PASSAGE), True, None, False, False),
    ]
    flagged_df = flag_contamination(
        table(DOCS_SCHEMA, cases),
        table(ITEMS_SCHEMA, [*enumerate(items), (None, PASSAGE)]),
    )
    assert rows(flagged_df.drop("n_items", "matched_tokens")) == [
        (case[0], *case[2:]) for case in cases
    ]


def brute_force_token_coverage(item: list[str], doc: list[str]) -> int:
    """Count item tokens covered by consistent alignments. Assumes lower-case words, names and digit-only numbers."""

    def iter_masked_variants(window):
        for predicates in ((str.isdigit, str.istitle), (str.isdigit,)):
            masked = [
                next((predicate for predicate in predicates if predicate(token)), token)
                for token in window
            ]
            yield tuple(masked if sum(map(callable, masked)) <= 5 else window)

    item_ngrams, doc_ngrams = (
        [set(iter_masked_variants(tokens[n : n + 8])) for n in range(len(tokens) - 7)]
        for tokens in (item, doc)
    )
    covered = set()
    for offset in range(-len(item_ngrams), len(doc_ngrams)):
        starts = [
            n
            for n in range(len(item_ngrams))
            if 0 <= n + offset < len(doc_ngrams)
            and item_ngrams[n] & doc_ngrams[n + offset]
        ]
        positions = {start + step for start in starts for step in range(8)}
        substitutions = {
            (item[n], doc[n + offset]) for n in positions if not item[n].islower()
        }
        doc_names = [
            doc_token for item_token, doc_token in substitutions if item_token.istitle()
        ]
        if 4 * (
            len(substitutions)
            - len(dict(substitutions))
            + len(doc_names)
            - len(set(doc_names))
        ) <= len(substitutions):
            covered |= positions
    return len(covered)


def test_generated_questions_match_brute_force_with_high_recall():
    rng = random.Random(0)
    names = [word.strip(".").title() for word in generate_text(30, 40).split()]

    def fill_template(template, consistent=True):
        values = dict(zip("XY", rng.sample(names, 2))) | {
            slot: str(rng.randrange(999)) for slot in "MN"
        }
        return [
            (
                rng.choice(names)
                if slot in "XY" and not consistent
                else values.get(slot, slot)
            )
            for slot in template
        ]

    templates = [
        generate_text(40 + n, rng.randint(14, 40)).lower().replace(".", "").split()
        for n in range(25)
    ]
    templates = [
        [
            rng.choice("XYMN") if n % 3 == 0 and rng.random() < 0.8 else w
            for n, w in enumerate(t)
        ]
        for t in templates
    ]
    items = [fill_template(template) for template in templates]
    docs = [
        ["some", "words", *fill_template(template), "more"] for template in templates
    ]
    docs += [fill_template(template, consistent=False) for template in templates] + [
        fill_template(template)[rng.randrange(20) :] for template in templates
    ]
    docs += [
        [*fill_template(template)[:10], "inserted", *fill_template(template)[10:]]
        for template in templates
    ]
    coverage = {
        (d, i): brute_force_token_coverage(items[i], docs[d])
        for d, i in product(range(len(docs)), range(len(items)))
    }
    expected = [
        (d, i, n)
        for (d, i), n in coverage.items()
        if n >= 13 or n / len(items[i]) >= 0.7
    ]

    matches_df = benchmark_matches(
        documents(map(" ".join, docs)),
        table(ITEMS_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert rows(matches_df, "doc_id", "item_id", "matched_tokens") == expected
    assert sum(d == i for d, i, _ in expected) >= 0.9 * len(templates)
    assert len(expected) < 0.9 * len(docs)


def test_short_common_phrase_does_not_inflate_candidate_pairs(monkeypatch):
    pair_counts = []
    original_candidates = decontamination._candidates

    def candidates_spy(*args):
        pair_counts.append((pairs_df := original_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    phrase = "please answer question {} with the best available option"
    items = [
        f"{phrase.format(n)} item{n} {generate_text(100 + n, 20)}" for n in range(300)
    ]
    texts = [items[7], *(f"page{n} {phrase.format(n)} page{n}" for n in range(2000))]
    assert rows(
        benchmark_matches(documents(texts), table(ITEMS_SCHEMA, enumerate(items))),
        "doc_id",
        "item_id",
    ) == [(0, 7)]
    assert pair_counts[0] < 100


def test_phrase_shared_by_many_items_and_documents_is_aligned_once():
    phrase = generate_text(20, 18)
    benchmark_df = table(
        ITEMS_SCHEMA,
        [(n, f"{phrase} item{n} {generate_text(100 + n, 17)}") for n in range(60)],
    )
    texts = [f"{generate_text(1000 + n, n)} {phrase} page{n}" for n in range(200)] + [
        f"{phrase} item7 {generate_text(107, 17)}"
    ]
    representatives_df, matches_df = decontamination._find_benchmark_overlaps(
        documents(texts), benchmark_df, OverlapConfig()
    )
    assert (representatives_df.count(), matches_df.count()) == (201, 2 * 60)
    expected = [(n, 60, 0, 18) for n in range(200)] + [(200, 60, 7, 36)]
    flagged_df = flag_contamination(documents(texts), benchmark_df)
    assert (
        rows(flagged_df, "doc_id", "n_items", "item_id", "matched_tokens") == expected
    )


def test_returns_all_matching_items_for_each_document():
    combined_text = f"{PASSAGE} {SHORT}"
    matches_df = benchmark_matches(
        documents([combined_text, "clean", hidden(combined_text)]),
        table(ITEMS_SCHEMA, BENCHMARK),
    )
    assert rows(matches_df) == [
        (doc_id, *item, 1.0, False, False)
        for doc_id in (0, 2)
        for item in ((2, 50), (3, 6))
    ]


def test_drop_contaminated_preserves_clean_rows():
    null_id_rows = [(None, BENCHMARK_QUESTION), (None, "x")]
    docs_df = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            [
                (1, BENCHMARK_QUESTION),
                (1, BENCHMARK_QUESTION),
                (2, "x"),
                (2, "x"),
                *null_id_rows,
            ],
        ),
        "item_id",
        "leak_0",
    )
    clean_df = drop_contaminated(docs_df, table(ITEMS_SCHEMA, BENCHMARK))
    assert rows(clean_df) == [(doc_id, "x", "mine", "mine") for doc_id in (None, 2, 2)]


def test_handles_empty_inputs():
    assert rows(flag_contamination(documents([]), table(ITEMS_SCHEMA, BENCHMARK))) == []
    assert rows(
        flag_contamination(documents([BENCHMARK_QUESTION]), table(ITEMS_SCHEMA))
    ) == [(0, False, 0, None, 0, False, False)]


def test_sample_contamination_matches_substring_search(spark, sample):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(text) for (text,) in sample_rows(sample, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalize_text(text))
        for doc_id, text in sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in docs
    )
    assert (
        rows(queries.benchmark_contamination(spark, sample), "doc_id", "n_items")
        == expected
    )
