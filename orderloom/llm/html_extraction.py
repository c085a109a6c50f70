"""Extract the main text of web pages using a conditional random field (CRF) over the block tree.

Each node is boilerplate, content, or a frame that wraps content along with other elements. Unary
potentials score a node's tag, naming attributes, length and link density, and a pairwise potential
couples its state to its parent's. As a result, a one-word paragraph inside the article is kept,
while a long, well-written comment outside it is dropped. A text node is kept if its marginal
probability of being content meets the threshold.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

from orderloom.llm import dom
from orderloom.llm.columns import sanitized_text_col, with_struct_fields
from orderloom.llm.sampling import bounded_sample
from orderloom.llm.tasks import make_batch_udf
from orderloom.llm.tree_crf import Evidence, Forest, TreeCrf

BOILERPLATE, FRAME, CONTENT = _STATES = range(3)
_TEXT, _PROSE, _CONTAINER = _KINDS = range(3)

# Words that sites commonly use in the classes, ids and roles of their elements.
_CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"ads?|adsbygoogle|advert\w*|alert|aside|banner|breadcrumbs?|byline|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookies?|copyright|cta|dialog|disclaimer|discussion|disqus"
    r"|foot|footer|gdpr|header|legal|login|masthead|menu|meta|modal|nav|navbar|navigation"
    r"|newsletter|notice|overlay|pager|pagination|popular|popup|promo\w*|rail|recommend\w*"
    r"|related|replies|reply|respond|responses|search|share|sharing|side|sidebar|signup|social"
    r"|sponsor\w*|subscribe|tags|teaser|toolbar|topbar|trending|widgets?"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMED_CONTENT, _NAMED_BOILERPLATE = 1, 2
_BOILERPLATE_TAGS = (
    "header",
    "footer",
    "nav",
    "aside",
    "menu",
    "form",
    "dialog",
    "address",
)

_TAGS = {
    tag: n
    for n, tag in enumerate((dom.ROOT, dom.TEXT, *dom.PROSE_TAGS, *dom.GROUPING_TAGS))
}
_LENGTH_BINS = (12, 30, 70, 160, 400)
_LINK_DENSITY_BINS = (0.01, 0.25, 0.5, 0.8)
_PAGE_SHARE_BINS = (0.001, 0.1, 0.3, 0.6, 0.9)
# Weight of a headline, in characters of prose, when selecting a page's densest container.
_HEADLINE_CHARS = 300
_MAX_VOTES = 4

# Number of distinct values for each categorical node feature.
_FEATURE_CARDINALITIES = {
    "kind": len(_KINDS),
    "tag": len(_TAGS),
    "naming": 4,
    "is_set_apart": 2,
    "length": len(_LENGTH_BINS) + 1,
    "links": len(_LINK_DENSITY_BINS) + 1,
    "share": len(_PAGE_SHARE_BINS) + 1,
    "place": 5,
    "holds_headline": 2,
    "precedes_headline": 2,
    "markup": 4,
}
# Feature crosses: each combination of values in a template is one model feature.
_FEATURE_TEMPLATES = (
    ("kind", "tag"),
    ("kind", "naming", "holds_headline"),
    ("is_set_apart",),
    ("is_set_apart", "place"),
    ("kind", "length", "links"),
    ("kind", "links"),
    ("kind", "share", "holds_headline"),
    ("kind", "place", "precedes_headline"),
    ("kind", "markup", "is_set_apart"),
    ("markup", "place"),
)
_TEMPLATE_SHAPES = [
    tuple(_FEATURE_CARDINALITIES[name] for name in template)
    for template in _FEATURE_TEMPLATES
]
*_OFFSETS, _N_FEATURES = accumulate(map(prod, _TEMPLATE_SHAPES), initial=0)


def fit_content_model(
    labelled_df: DataFrame,
    html: str = "html",
    max_pages: int = 600,
    max_page_bytes: int = 200_000,
) -> TreeCrf:
    """Fit the CRF on pages whose main content is labelled with ``data-main="1"``.

    Nested boilerplate, such as an advert, is labelled ``data-main="0"``. The attribute is used only
    as a label, never as a feature. The model is fitted on at most ``max_pages`` distinct pages of
    at most ``max_page_bytes`` each, sampled by a hash of their HTML. Null and empty pages are
    ignored. With no training pages, the returned model extracts no text.
    """
    pages = labelled_df.select(sanitized_text_col(html).alias("html"))
    valid_pages = pages.filter(octet_length("html").between(1, max_page_bytes))
    sample = bounded_sample(valid_pages, max_pages).collect()
    n_states = len(_STATES)
    shapes = (
        (_N_FEATURES, n_states),
        (_FEATURE_CARDINALITIES["kind"], n_states, n_states),
    )
    initial_model = TreeCrf(*map(np.zeros, shapes), _MAX_VOTES)
    if not sample:
        return initial_model
    nodes, evidence = _featurise_pages([row.html for row in sample])
    is_main = np.array([node.is_labelled_main for node in nodes])
    contains_main = evidence.forest.sum_below(is_main) > 0
    labels = np.select([is_main, contains_main], [CONTENT, FRAME], BOILERPLATE)
    return initial_model.fitted(evidence, labels, decay=1.0, steps=100)


def extract_main_text(
    pages: DataFrame, model: TreeCrf, html: str = "html", min_probability: float = 0.5
) -> DataFrame:
    """Add ``text``, all of a page's content blocks joined by newlines, and its length ``n_chars``.

    A page that is null, empty or has no content gives an empty string. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            extract_main_text_batch(batch.to_pylist(), model, min_probability),
            pa.string(),
        )

    extract_udf = make_batch_udf(pages.sparkSession, extract_batch, pa.string())
    extracted_df = with_struct_fields(
        pages, struct(extract_udf(sanitized_text_col(html)).alias("text"))
    )
    return with_struct_fields(
        extracted_df, struct(F.length("text").cast("long").alias("n_chars"))
    )


def extract_main_text_batch(
    pages: Sequence[str], model: TreeCrf, min_probability: float = 0.5
) -> list[str]:
    """Return the main text of each page in a batch."""
    if not pages:
        return []
    nodes, evidence = _featurise_pages(pages)
    is_content = model.marginals(evidence)[0][:, CONTENT] >= min_probability
    blocks_by_page = []
    for node, keep in zip(nodes, is_content.tolist()):
        if node.tag == dom.ROOT:
            blocks_by_page.append([])
        elif keep and node.text:
            blocks_by_page[-1].append(node.text)
    return list(map("\n".join, blocks_by_page))


def _featurise_pages(pages: Sequence[str]) -> tuple[list[dom.Node], Evidence]:
    """Parse pages into one forest, prune elements without text, and compute the CRF features."""
    trees = list(map(dom.parse_blocks, pages))
    nodes, sizes = list(chain.from_iterable(trees)), np.array(list(map(len, trees)))
    parents = np.array([node.parent for node in nodes]) + np.repeat(
        sizes.cumsum() - sizes, sizes
    )
    depths = np.array([node.depth for node in nodes])
    has_text = (
        Forest(parents, depths).sum_below(np.array([bool(node.text) for node in nodes]))
        > 0
    )
    retained_indices = np.flatnonzero(has_text | (depths == 0))
    nodes = [nodes[index] for index in retained_indices.tolist()]
    forest = Forest(
        np.searchsorted(retained_indices, parents[retained_indices]),
        depths[retained_indices],
    )

    node_features = _compute_node_features(nodes, forest)
    feature_ids = [
        offset + np.ravel_multi_index([node_features[name] for name in template], shape)
        for template, shape, offset in zip(
            _FEATURE_TEMPLATES, _TEMPLATE_SHAPES, _OFFSETS
        )
    ]
    return nodes, Evidence(forest, np.column_stack(feature_ids), node_features["kind"])


def _compute_node_features(
    nodes: list[dom.Node], forest: Forest
) -> dict[str, np.ndarray]:
    tags, name_flags, chars, link_chars = np.array(
        [
            (
                _TAGS[node.tag],
                _classify_names(node.names),
                len(node.text),
                node.link_chars,
            )
            for node in nodes
        ]
    ).T

    def is_tag(*tag_names: str) -> np.ndarray:
        return np.isin(tags, [_TAGS[tag] for tag in tag_names])

    root = forest.roots[is_tag(dom.ROOT).cumsum() - 1]

    def compute_page_share(values: np.ndarray) -> np.ndarray:
        subtree_sums = forest.sum_below(values)
        return subtree_sums / np.maximum(subtree_sums[root], 1)

    kind = np.select(
        [is_tag(dom.TEXT), is_tag(*dom.PROSE_TAGS)], [_TEXT, _PROSE], _CONTAINER
    )
    length = forest.sum_below(chars)
    non_link_chars = chars - link_chars

    # Page-wide wrappers (a form or a "has-sidebar" div) and article headers are not boilerplate.
    has_h1_or_main = forest.sum_below(is_tag("h1", "main")) > 0
    text_share = compute_page_share(non_link_chars)
    wraps_page = is_tag("form", "div") & (
        has_h1_or_main & (text_share > 0.5) | (compute_page_share(chars) > 0.99)
    )
    is_exempt = wraps_page | has_h1_or_main & (
        forest.sum_above(is_tag("article", "main")) > 0
    )
    is_boilerplate = (
        is_tag(*_BOILERPLATE_TAGS) | (name_flags >= _NAMED_BOILERPLATE)
    ) & ~is_exempt
    is_in_main_flow = forest.sum_above(is_boilerplate) == 0
    prose_chars = non_link_chars * is_in_main_flow

    is_headline = is_tag("h1") & (forest.sum_below(prose_chars) > 0)
    n_headlines = forest.sum_below(is_headline)
    cumulative_headlines = is_headline.cumsum()
    is_article = is_tag("article") & is_in_main_flow
    n_articles = forest.sum_below(is_article)
    article_conditions = [
        forest.sum_above(is_article) > 0,
        n_articles > 0,
        n_articles[root] > 0,
    ]
    return {
        "kind": kind,
        "tag": np.where(kind == _TEXT, tags[forest.parents], tags),
        "naming": name_flags,
        "is_set_apart": ~is_in_main_flow,
        "length": np.digitize(length, _LENGTH_BINS),
        "links": np.digitize(
            forest.sum_below(link_chars) / length.clip(min=1), _LINK_DENSITY_BINS
        ),
        "share": np.digitize(compute_page_share(prose_chars), _PAGE_SHARE_BINS)
        * (kind == _CONTAINER),
        "place": _compute_relative_positions(
            forest,
            root,
            kind == _CONTAINER,
            prose_chars + _HEADLINE_CHARS * is_headline,
        ),
        "holds_headline": n_headlines > 0,
        "precedes_headline": (
            (cumulative_headlines == cumulative_headlines[root])
            & (n_headlines == 0)
            & (n_headlines[root] > 0)
        ),
        "markup": np.select(article_conditions, [3, 2, 1], 0),
    }


def _compute_relative_positions(
    forest: Forest, root: np.ndarray, is_container: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Encode each node's position relative to the container that directly holds the most prose."""
    total_weights = weights.copy()
    for level in reversed(forest.levels):
        non_containers = level[~is_container[level]]
        np.add.at(
            total_weights, forest.parents[non_containers], total_weights[non_containers]
        )
    densest = np.lexsort((-total_weights * is_container, root))[root]
    is_densest, is_root = (np.arange(len(root)) == node for node in (densest, root))
    is_sibling = (forest.parents == forest.parents[densest]) & ~is_root
    position_conditions = [
        is_densest,
        forest.sum_above(is_densest) > 0,
        forest.sum_below(is_densest) > 0,
        forest.sum_above(is_sibling) > 0,
    ]
    return np.select(position_conditions, [4, 3, 2, 1], 0)


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> int:
    words = [word.lower() for word in _NAME_WORDS.findall(names)]
    suggests_content = not _CONTENT_NAMES.isdisjoint(words)
    suggests_boilerplate = any(map(_BOILERPLATE_NAMES.fullmatch, words))
    return _NAMED_CONTENT * suggests_content + _NAMED_BOILERPLATE * suggests_boilerplate
