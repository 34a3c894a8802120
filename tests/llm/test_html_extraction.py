"""Tests for HTML main-text extraction. All pages in this module are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from airmerge.llm.chain_crf import ChainCrf, LabelledChains, _forward_backward
from airmerge.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import data_folder

MENU = "<ul><li><a href='/'>Home</a><li><a href='/a?b>c'>About us</a></ul>"
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><div class='cookieNotice'><p>{other}</div>"
    "<main><article><header><h1>{title}</h1></header><p>{first}<aside><p>{other}</p></aside>"
    "<ul><li>{item}</ul><div class=ad>{other}</div><p>{last}</p><footer>Tags</footer></article>"
    "<section id=comments><article><p>{other}<p>{other}<p>{other}</article></section></main>",
    "<form><div class='page has-sidebar'><div id=top-menu>{menu}</div><div class='entry-content'>"
    "<h1>{title}</h1>{first}<br>{item}<br/>{last}</div><div class=sidebar><div class=content>"
    "<p>{other}</div></div><p hidden>{other}</p></div></form>",
    "<div class=x1>{menu}</div><div class=x2><h1>{title}</h1><p>{first}</p><h2>{item}</h2>"
    "<p>{last}</p></div><div id=x3><div><b>Sam</b><p>{other}</p></div></div><div>&copy; Us</div>",
    "<article><h1>{title}</h1><p>{first}<pre>{item}</pre><blockquote>{last}</blockquote></article>"
    "<section><h3>2 thoughts</h3><article><p>{other}</article><article><p>{other}</article>",
    "<h1 class=post-title>{title}</h1><div><p>{first}<p>{item}<p>{last}</div>"
    "<div><article><a href=/next>Read this next</a></article></div>",
    "<main><h1>{title}</h1><div class=post-body><p>{first}<p>{item}<p>{last}</div></main>",
    "<TABLE><TR><TD>{menu}<TD><H1>{title}</H1><DIV>{first}</DIV><DIV>{item}</DIV><DIV>{last}</DIV>"
    "<TR><TD>&copy; Us</TABLE><form><label>Mail</label><input><button>Send</button></form>",
    "<div class='layout has-sidebar'><article><h2>{title}</h2><p>{first}<p>{item}<p>{last}</div>",
    "<h1>{title}</h1><article class='post category-social'><p>{first}<p>{item}<p>{last}</article>",
    "<article><h1>{title}</h1><p>{first}<section id=side-effects>"
    "<h2>{item}</h2><p>{last}</article>",
    "<article><h1>{title}</h1><p>{first}<h2 id=social-impact>{item}</h2><p>{last}</article>",
    "<main><h1>{title}</h1><p>{first}<p>{item}<p>{last}"
    "<div id=disqus_thread><p>{other}</div></main>",
    "<main><h1>{title}</h1><p>{first}<p>{item}<p>{last}<div id=kommentare><p>{other}</div></main>",
    "<main><article><h1>{title}</h1><p>{first}<p>{item}<p>{last}</article>"
    "<div id=reacties><p>{other}<p>{other}<p>{other}<p>{other}<p>{other}</div></main>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(spark.read.parquet(f"{data_folder('sf0.01')}/pages.parquet"))


def extract_texts(table, model, htmls):
    pages = with_clashing_columns(
        table("html STRING", [(html,) for html in htmls]), "text"
    )
    rows = extract_main_text(pages, model).collect()
    assert_clashing_columns_survive(rows)
    return [row.text for row in rows]


def test_generalises_to_unseen_layouts(table, model):
    parts = {
        "title": generate_prose(0, 5),
        "first": generate_prose(1, 60),
        "item": generate_prose(2, 3),
        "last": generate_prose(3, 40),
    }
    htmls = [
        layout.format(menu=MENU, other=generate_prose(4, 45) + ".", **parts)
        for layout in LAYOUTS
    ]
    assert extract_texts(table, model, htmls) == ["\n".join(parts.values())] * len(
        LAYOUTS
    )
    assert not any(extract_page_text(html, ChainCrf({})) for html in htmls)


@pytest.mark.parametrize(
    "inline",
    [
        "<span class='search-term'>Leeds</span>",
        "<a title='the hidden cost' href=x>Leeds</a>",
        "Le<svg><title>icon</title><text>no</text></svg>eds",
        "Leeds<span hidden>no</span><i style='display: none'>no</i><button><div>no</div></button>",
    ],
)
def test_inline_markup_does_not_split_blocks_or_drop_text(model, inline):
    html = f"<article><h1>Prices</h1><p>Prices rose in {inline} last year</p></article>"
    assert extract_page_text(html, model) == "Prices\nPrices rose in Leeds last year"


def test_edge_case_pages(table, model):
    paragraphs = [generate_prose(seed, 30) for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "No markup, and 1 < 2.": "No markup, and 1 < 2.",
        "<article></b><p> A&amp;B\n&lt;p&gt;&nbsp;&#233;t<i>é</i> <!-- <p>no --></x>": "A&B <p> été",
        "<article><p>Kept<script>x = '</p>'</script><style>p {}</style><script>open": "Kept",
        "<article>"
        + "<div>" * 20_000
        + "Deep &#"
        + "9" * 5000
        + "; <a href='": "Deep �",
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    assert extract_texts(table, model, [*cases] * 2) == [*cases.values()] * 2


def test_learns_custom_extraction_from_few_labelled_pages(table, model):
    def make_labelled_page(seed):
        lines = [generate_prose(10 * seed + i, 30) for i in range(3)]
        html = (
            f"<div><p>{lines[0]}<blockquote>{lines[1]}</blockquote><p>{lines[2]}</div>"
        )
        return html, f"{lines[0]}\n{lines[2]}"

    rows = [
        *map(make_labelled_page, range(5)),
        *((f"<p>{n}", None) for n in range(3000)),
    ]
    custom_model = fit_extractor(
        table("html STRING, gold STRING", rows), "gold", 5, layouts=0
    )
    html, expected = make_labelled_page(500)
    assert (
        extract_page_text(html, model)
        != expected
        == extract_page_text(html, custom_model)
    )


def test_empty_input(table):
    pages = table("html STRING", [])
    assert fit_extractor(pages, layouts=0) == ChainCrf({})
    generic_model = fit_extractor(pages, layouts=200)
    assert (
        extract_page_text(
            f"<nav>{MENU}</nav><main><h1>A</h1><p>B</main>", generic_model
        )
        == "A\nB"
    )
    assert extract_main_text(pages, generic_model).count() == 0


@pytest.mark.parametrize("size", range(1, 8))
def test_viterbi_and_marginals_match_brute_force(size):
    rng = random.Random(size)
    scores = [rng.gauss(0, 1) for _ in range(size)]
    transitions = [[rng.gauss(0, 2) for _ in range(2)] for _ in range(2)]
    paths = list(product([False, True], repeat=size))
    transition_scores = [
        sum(transitions[a][b] for a, b in pairwise(path)) for path in paths
    ]
    path_scores = np.dot(paths, scores) + transition_scores
    crf = ChainCrf({str(i): score for i, score in enumerate(scores)}, transitions)
    assert (
        tuple(crf.decode([[str(i)] for i in range(size)]))
        == paths[np.argmax(path_scores)]
    )

    marginals, _ = _forward_backward(
        np.array(scores), np.arange(size) > 0, np.array(transitions)
    )
    assert marginals == pytest.approx(
        np.average(paths, axis=0, weights=np.exp(path_scores))
    )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = random.Random(0)
    chains = [[rng.sample("abcd", 2) for _ in range(size)] for size in (1, 6, 3, 1)]
    labels = [[rng.random() < 0.5 for _ in chain] for chain in chains]
    examples = LabelledChains(pa.array(chains), pa.array(labels))

    def log_likelihood(weights):
        def score_path(chain, path):
            active_features = [
                name
                for features, label in zip(chain, path)
                if label
                for name in features
            ]
            transition_score = sum(weights[4 + 2 * a + b] for a, b in pairwise(path))
            return transition_score + sum(
                weights[examples.names.index(name)] for name in active_features
            )

        def score_all_paths(chain):
            return [
                score_path(chain, path) for path in product([0, 1], repeat=len(chain))
            ]

        return sum(
            score_path(*example) - np.logaddexp.reduce(score_all_paths(example[0]))
            for example in zip(chains, labels)
        )

    params = np.array([rng.gauss(0, 1) for _ in range(8)])
    numerical_gradient = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6
        for h in 1e-6 * np.eye(8)
    ]
    assert examples.gradient(params) == pytest.approx(numerical_gradient, abs=1e-6)
