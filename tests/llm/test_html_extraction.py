"""Tests for HTML main text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from creaseline.llm.crf import LabelledSequence, CRFModel, fit_crf
from creaseline.llm.html_blocks import extract_leaf_blocks
from creaseline.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    main_text,
    train_extractor,
)
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_words, table, with_conflicting_columns

LABELLED_PAGE_SCHEMA = "html string, main_text string"


def generate_labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_sentence() -> str:
        return " ".join(generate_words(rng.randrange(10**6), rng.randint(3, 30))) + "."

    def build_element(tag: str, name: str, inner_html: str) -> str:
        return (
            f'<div class="{name}">{inner_html}</div>'
            if seed % 2
            else f'<{tag} id="{name}">{inner_html}</{tag}>'
        )

    blocks = [generate_sentence() for _ in range(rng.randint(2, 7))]
    paragraphs = [f"<p>{block}</p>" for block in blocks[1:]]
    paragraphs.insert(
        rng.randrange(len(blocks)),
        build_element("aside", "ad-slot", generate_sentence()),
    )
    sections = [
        build_element("article", "story", f"<h1>{blocks[0]}</h1>{''.join(paragraphs)}"),
        build_element("nav", "mainMenu", '<li><a href="/">Home</a>' * 3),
        build_element("aside", "sidebar", f"<p>{generate_sentence()}</p>"),
        build_element(
            "section",
            "comments",
            "".join(f"<p>{generate_sentence()}</p>" for _ in range(8)),
        ),
    ]
    rng.shuffle(sections)
    return "".join(sections) + build_element(
        "footer", "footer", generate_sentence()
    ), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> CRFModel:
    edge_cases = [(None, "lost"), ("<p>unlabelled</p>", None), ("", "")]
    return train_extractor(
        table(
            spark,
            [*map(generate_labelled_page, range(200)), *edge_cases],
            LABELLED_PAGE_SCHEMA,
        ),
        max_pages=150,
    )


def score(model: CRFModel, sequence: LabelledSequence, labels) -> float:
    steps = zip(sequence.features, sequence.relations, (0, *labels), labels)
    return sum(
        model.transitions[relation][prev_label][label]
        + label * sum(model.weights[feature] for feature in features)
        for features, relation, prev_label, label in steps
    )


def generate_random_chains(count: int) -> list[LabelledSequence]:
    rng = random.Random(1)
    return [
        LabelledSequence(
            [rng.sample("abcde", 2) for _ in range(n)],
            *(rng.choices([0, 1], k=n) for _ in range(2)),
        )
        for n in rng.choices(range(7), k=count)
    ]


def test_viterbi_finds_highest_scoring_labelling():
    rng = np.random.default_rng(1)
    for sequence in generate_random_chains(60):
        random_model = CRFModel(
            dict(zip("abcde", rng.normal(size=5).tolist())),
            rng.normal(size=(2, 2, 2)).tolist(),
        )
        best_labels = max(
            product([0, 1], repeat=len(sequence.labels)),
            key=lambda labels: score(random_model, sequence, labels),
        )
        assert random_model.decode(sequence.features, sequence.relations) == list(
            best_labels
        )


def test_training_converges_to_optimum_of_brute_force_likelihood():
    sequences = generate_random_chains(30)
    fitted_model = fit_crf(sequences, n_relations=2, tolerance=1e-12)
    fitted_params = np.append(
        list(fitted_model.weights.values()), fitted_model.transitions
    )

    def compute_loss(params: np.ndarray) -> float:
        candidate = CRFModel(
            dict(zip(fitted_model.weights, params)), params[5:].reshape(2, 2, 2)
        )
        path_scores = (
            [
                score(candidate, seq, labels)
                for labels in product([0, 1], repeat=len(seq.labels))
            ]
            for seq in sequences
        )
        return (
            sum(map(np.logaddexp.reduce, path_scores))
            - sum(score(candidate, seq, seq.labels) for seq in sequences)
            + params @ params / 2
        )

    assert all(
        abs(compute_loss(fitted_params + step) - compute_loss(fitted_params - step))
        < 1e-6
        for step in 1e-3 * np.eye(len(fitted_params))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d &amp;lt; &#233;&copy;</p>", ["a bc d &lt; é©"]),
        ("<b><div><p>one </b>block</p></div>", ["one block"]),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", ["one", "two lines", "three"]),
        (
            '<title>t</title><script>var p="</p>"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<p hidden>no<p style="display: none">no<p>a<svg><text>no</text></svg><button>no</button>b',
            ["ab"],
        ),
        (
            "</div><ul><li>a<li>b<ul><li>c</ul></ul>d<![odd[ x ]]> < e",
            ["a", "b", "c", "d < e"],
        ),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages_df = table(
        spark, map(generate_labelled_page, range(1000, 1200)), LABELLED_PAGE_SCHEMA
    )
    assert extract_main_text(pages_df, model).filter("text = main_text").count() >= 196


def test_labels_single_article_pages_from_markup(spark):
    pages_df = table(
        spark,
        [
            *map(generate_labelled_page, range(20)),
            (None, None),
            ("<article>a</article>" * 2, ""),
        ],
        LABELLED_PAGE_SCHEMA,
    )
    assert collect_sorted_rows(label_by_markup(pages_df)) == sorted(
        map(generate_labelled_page, range(0, 20, 2))
    )
    assert label_by_markup(pages_df, max_pages=3).count() == 3


def test_long_and_deeply_nested_pages_are_not_truncated(model):
    blocks = [f"Paragraph number {number} of a long story." for number in range(20_000)]
    assert main_text(
        "<div>" * 20_000 + "<article><p>" + "<p>".join(blocks), model
    ) == "\n\n".join(blocks)


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    html, expected = generate_labelled_page(1)
    pages_df = with_conflicting_columns(
        table(
            spark, [(None, 1), ("", 1), (html, 1), (html, 1)], "html string, text int"
        )
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    assert collect_sorted_rows(extracted_df, "text") == [
        ("",),
        ("",),
        (expected,),
        (expected,),
    ]


def test_handles_empty_inputs(spark, model):
    assert (
        extract_main_text(table(spark, [], LABELLED_PAGE_SCHEMA), model).collect() == []
    )
    assert (
        main_text(
            generate_labelled_page(1)[0],
            train_extractor(table(spark, [], LABELLED_PAGE_SCHEMA)),
        )
        == ""
    )
