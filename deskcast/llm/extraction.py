"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by path. An element's importance reflects how much its
child layout varies across pages, and its text's importance how much that text varies. Both are
measured as entropy. Low-importance subtrees form the site template and are pruned from every page.

Entropy cannot detect ads that change on every page, or any boilerplate on a single-page host. Text
importance is therefore also weighted by the page's markup: link text gets zero weight, as does text
marked up as a menu, a comment or similar boilerplate.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from deskcast.llm.markup import Element, ParsedPage
from deskcast.llm.texts import to_bytes_list
from deskcast.session import materialize

# In the importance of a subtree with n distinct layouts, text has a weight of ATTENUATION ** n.
ATTENUATION = 0.9

_HOST_PATTERN = re.compile(
    r"\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
)
_PAGE_BATCH_SIZE = 512
# One row per node and feature: a layout of an element node, or a text block of a content node.
_FEATURE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "feature": pa.int64(),
        "feature_pages": pa.int64(),
        "feature_chars": pa.int64(),
        "pages": pa.int64(),
        "chars": pa.int64(),
        "plain_chars": pa.int64(),
        "ancestors": pa.list_(pa.int64()),
    }
)


def build_site_style_tree(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Build each host's style tree as ``node``, ``parent``, ``pages`` and ``importance`` (0 to 1).

    Node ids are hashes of the host and element path. Aggregation is keyed by node and feature, so
    even a host with a third of all pages does not cause skew.
    """
    html_pages = pages.select(pages[url_col], pages[html_col]).toDF("url", "html")
    node_aggs = [F.sum(name).alias(name) for name in ("pages", "chars", "plain_chars")]
    node_aggs.append(F.first("ancestors", ignorenulls=True).alias("ancestors"))
    count = F.col("feature_pages")
    length = F.col("feature_chars")
    node_stats = (
        html_pages.mapInArrow(_extract_features, from_arrow_schema(_FEATURE_SCHEMA))
        .groupBy("node", "feature", "feature_chars")
        .agg(F.nullif(F.sum(count), F.lit(0)).alias("feature_pages"), *node_aggs)
        .groupBy("node")
        .agg(
            F.count(count).alias("features"),
            F.try_divide(F.sum(count * F.ln(count)), F.sum(count)).alias(
                "layout_sameness"
            ),
            F.try_divide(F.sum(length * F.ln(count)), F.sum(length)).alias(
                "text_entropy"
            ),
            *node_aggs,
        )
    )
    # Entropy uses the page count as its log base, plus one to discount small samples.
    log_base = F.ln(F.col("pages") + 1)
    nodes = materialize(
        node_stats.withColumns(
            {
                "presentation": (F.ln("pages") - F.col("layout_sameness")) / log_base,
                "informative_chars": F.col("plain_chars")
                * (1 - F.col("text_entropy") / log_base),
            }
        )
    )

    subtree_root = F.explode(F.array_append("ancestors", F.col("node"))).alias("node")
    content_scores = (
        nodes.where(F.col("chars") > 0)
        .select(subtree_root, "chars", "informative_chars")
        .groupBy("node")
        .agg((F.sum("informative_chars") / F.sum("chars")).alias("content"))
    )
    text_weight = F.when(F.col("chars") > 0, 1.0).otherwise(
        F.pow(ATTENUATION, F.col("features"))
    )
    importance = text_weight * F.col("content") + (1 - text_weight) * F.col(
        "presentation"
    )
    parent = F.try_element_at("ancestors", F.lit(-1)).alias("parent")
    scored = nodes.join(content_scores, "node").withColumn("importance", importance)
    return scored.select("node", parent, "pages", "importance")


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.25,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_broadcast_nodes: int = 4_000_000,
) -> DataFrame:
    """Return each page's id, URL and main ``text`` (its unpruned blocks joined by blank lines).

    Entropy-based pruning never empties a page or removes most of an ``<article>``, so duplicate
    pages keep their text. Null or empty HTML produces empty text. A page whose URL is null or has
    no host is treated as its own site. Rows with null or duplicate ids are preserved, other columns
    are dropped, and empty input produces empty output.

    Template nodes are counted and broadcast (8 bytes each) if there are at most
    ``max_broadcast_nodes``. Otherwise they are joined to the pages, with the same result.
    """
    tree = build_site_style_tree(pages, url_col, html_col)
    template = materialize(
        tree.where(F.col("importance") < min_importance).select("node")
    )
    df = pages.select(pages[id_col], pages[url_col], pages[html_col]).toDF(
        "id", "url", "html"
    )
    if template.count() <= max_broadcast_nodes:
        text = _extract_text_via_broadcast(template)
    else:
        df = _with_template_nodes(df, template)
        text = _extract_text_via_join()
    return df.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text")
    )


class _MappedPage:
    """A parsed page with its elements and text blocks mapped to site style tree nodes."""

    def __init__(self, url: bytes, source: bytes) -> None:
        self.page = ParsedPage(source.decode(errors="replace"))
        host = _HOST_PATTERN.match(url.decode(errors="replace"))[1].lower()
        site_hash = xxhash.xxh3_64_intdigest(host.encode() or source) >> 1
        self.paths: dict[Element | None, tuple[int, ...]] = {None: ()}
        for element in self.page.elements:
            parent_path = self.paths[element.parent]
            self.paths[element] = (
                *parent_path,
                _hash(element.label, parent_path[-1] if parent_path else site_hash),
            )
        self.text_nodes = [
            _hash(
                "#furniture" if element.is_furniture else "#text",
                self.paths[element][-1],
            )
            for element, _, _ in self.page.blocks
        ]

    def nodes(self) -> list[int]:
        return list(
            {*self.text_nodes, *(self.paths[e][-1] for e in self.page.elements)}
        )

    def main_text(self, template: set[int]) -> str:
        blocks = self.page.blocks
        main_blocks = [
            block
            for block, node in zip(blocks, self.text_nodes)
            if node not in template
        ]
        subtree_chars = Counter()
        for element, text, _ in main_blocks:
            for node in template.intersection(self.paths[element]):
                subtree_chars[node] += len(text)
        # Keep a template subtree if it contains at least half of the remaining text.
        total_chars = _count_non_link_chars(main_blocks)
        pruned_nodes = {
            node for node, chars in subtree_chars.items() if 2 * chars < total_chars
        }
        main_blocks = [
            block
            for block in main_blocks
            if pruned_nodes.isdisjoint(self.paths[block.element])
        ]

        fallback_blocks = [block for block in blocks if not block.element.is_furniture]
        if self.page.main.tag == "article" and 2 * _count_non_link_chars(
            main_blocks
        ) < _count_non_link_chars(fallback_blocks):
            main_blocks = fallback_blocks
        elif not main_blocks:
            main_blocks = [
                block
                for block in fallback_blocks
                if 2 * block.link_chars <= len(block.text)
            ]
        return "\n\n".join(block.text for block in main_blocks)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def _count_non_link_chars(blocks: list) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _map_pages_to_nodes(urls: pa.Array, sources: pa.Array) -> Iterator[_MappedPage]:
    return map(_MappedPage, to_bytes_list(urls), to_bytes_list(sources))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAGE_BATCH_SIZE):
            yield _aggregate_page_features(
                _map_pages_to_nodes(*batch.slice(offset, _PAGE_BATCH_SIZE).columns)
            )


def _aggregate_page_features(mapped_pages: Iterator[_MappedPage]) -> pa.RecordBatch:
    """Aggregate pages to one row per node and feature, plus a null-feature totals row per node."""
    feature_counts = Counter()
    page_counts = Counter()
    chars = Counter()
    plain_chars = Counter()
    ancestors = {}
    for mapped_page in mapped_pages:
        layouts, text_features = {}, set()
        for element in mapped_page.page.elements:
            *parent_path, node = mapped_page.paths[element]
            ancestors[node] = parent_path
            layouts.setdefault(node, []).extend(element.children)
        for (element, text, link_chars), node in zip(
            mapped_page.page.blocks, mapped_page.text_nodes
        ):
            ancestors[node] = mapped_page.paths[element]
            text_features.add((node, _hash(text), len(text)))
            chars[node] += len(text)
            plain_chars[node] += 0 if element.is_furniture else len(text) - link_chars
        feature_counts.update(
            [
                *text_features,
                *((n, _hash(" ".join(tags)), 0) for n, tags in layouts.items()),
            ]
        )
        page_counts.update([*layouts, *set(mapped_page.text_nodes)])

    rows = [
        (n, key, count, size, 0, 0, 0, None)
        for (n, key, size), count in feature_counts.items()
    ]
    rows += [
        (n, None, 0, 0, page_counts[n], chars[n], plain_chars[n], ancestors[n])
        for n in page_counts
    ]
    return pa.record_batch(list(map(list, zip(*rows))), schema=_FEATURE_SCHEMA)


def _extract_text_via_broadcast(template: DataFrame) -> Column:
    # Append the maximum int64 as a sentinel so that searchsorted always returns a valid index.
    nodes = np.append(
        np.sort(template.toArrow()["node"].to_numpy()), np.iinfo(np.int64).max
    )
    broadcast_nodes = template.sparkSession.sparkContext.broadcast(nodes)

    def extract_text(mapped_page: _MappedPage) -> str:
        template_nodes = broadcast_nodes.value[
            broadcast_nodes.value.searchsorted(mapped_page.nodes())
        ]
        return mapped_page.main_text(set(template_nodes.tolist()))

    return _apply_page_udf(extract_text, pa.string())


def _extract_text_via_join() -> Column:
    def extract_text(mapped_page: _MappedPage, template_nodes: pa.Scalar) -> str:
        return mapped_page.main_text(set(template_nodes.as_py() or ()))

    return _apply_page_udf(extract_text, pa.string(), "template_nodes")


def _with_template_nodes(df: DataFrame, template: DataFrame) -> DataFrame:
    """Add each page's ``template_nodes``, using a join that AQE can split for skewed hosts."""
    keyed = df.withColumn("key", F.xxhash64("id", "url", "html"))
    nodes = F.explode(_apply_page_udf(_MappedPage.nodes, pa.list_(pa.int64()))).alias(
        "node"
    )
    matched_nodes = keyed.select("key", nodes).join(template, "node")
    nodes_by_page = matched_nodes.groupBy("key").agg(
        F.collect_set("node").alias("template_nodes")
    )
    return keyed.join(nodes_by_page, "key", "left")


def _apply_page_udf(
    func: Callable, result_type: pa.DataType, *extra_cols: str
) -> Column:
    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, _map_pages_to_nodes(*columns[:2]), *columns[2:])),
            result_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(
        "url", "html", *extra_cols
    )
