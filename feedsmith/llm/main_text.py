"""The article of a web page, without what its site puts around it.

Pages of one host are made from templates. Tokens of a template come and go together,
so tokens whose counts agree on all pages of a host form a class (their *occurrence
vectors* are equal). A token is an element with its ancestors, or a text in its place.
A class is valid if it has an element and its tokens stand in one order on all pages.
Valid classes nest into the host's template. What lies between its tokens are slots,
filled anew on each page: the article is the text of those slots that are neither
menus nor, by the names of the elements around them, parts of the frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.html_blocks import Block, blocks
from feedsmith.llm.url_rules import url_host
from feedsmith.session import materialize
from feedsmith.tables import read_table

#: Pages a host needs before its template is deduced; below that, texts may agree by chance.
TEMPLATE_PAGES = 10

#: Share of a host's pages on which a token of its template stands, at least.
TEMPLATE_SHARE = 0.9

#: A slot with a larger share of linked characters, over all of a host's pages, is a menu.
MENU_LINKS = 0.5

#: A page of which the template would take a larger share of the article is a copy of its neighbours, and keeps its text.
COPIED = 0.5


def _tokens(page: list[Block]) -> tuple[list[int], list[int], list[int], list[int], list[int]]:
    """Each distinct token with its count, first place, characters and linked characters (both 0 for texts)."""
    found: dict[int, list[int]] = {}
    for place, block in enumerate(page):
        for depth, element in enumerate(block.path):
            entry = found.setdefault(element, [0, 100 * place + depth, 0, 0])
            entry[0] += 1
        if block.path:
            entry[2] += len(block.text)
            entry[3] += block.linked
        found.setdefault(_text_token(block), [0, 100 * place + 99, 0, 0])[0] += 1
    return (list(found), *map(list, zip(*found.values()))) if found else ([], [], [], [], [])


def _text_token(block: Block) -> int:
    return xxhash.xxh64_intdigest(block.text, seed=block.path[-1] if block.path else 0) >> 1


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            columns = zip(*(_tokens(blocks(html or "")) for html in part["html"].to_pylist()))
            yield pa.RecordBatch.from_arrays([part["host"], *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["host", "token", "count", "place", "chars", "linked"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, fixed, menus``: the template texts of each host, and its slots that hold menus.

    Only tokens on nearly all pages of a host with at least :data:`TEMPLATE_PAGES` pages
    enter, so a host's lists are hardly longer than its average page. Occurrence vectors
    are compared by a hash combined over pages, so that no host's pages come together.
    """
    read = pages.select(url_host(F.col("url")).alias("host"), "html").where("host != ''").mapInArrow(
        _page_tokens, "host string, token array<long>, count array<long>, place array<long>, chars array<long>, linked array<long>"
    )
    read = materialize(read.withColumn("page", F.monotonically_increasing_id()), "page-tokens")
    hosts = read.groupBy("host").agg(F.count("*").alias("host_pages")).where(F.col("host_pages") >= TEMPLATE_PAGES)
    token = read.select("host", "page", F.explode(F.arrays_zip("token", "count", "place", "chars", "linked")).alias("t")).select("host", "page", "t.*")
    common = materialize(
        token.groupBy("host", "token").agg(
            F.count("*").alias("pages"), F.bool_or(F.col("place") % 100 == 99).alias("is_text"), F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
        ).join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages")).drop("pages", "host_pages"),
        "template-tokens",
    )
    orders = (
        token.join(common.select("host", "token", "vector", "is_text"), ["host", "token"])
        .groupBy("host", "vector", "page").agg(F.hash(F.sort_array(F.collect_list(F.struct("place", "token")))["token"]).alias("order"), F.bool_and("is_text").alias("texts"))
        .groupBy("host", "vector").agg(F.min("order").alias("least"), F.max("order").alias("most"), F.bool_and("texts").alias("texts"))
        .where("least = most and not texts").select("host", "vector")
    )
    menu = F.col("linked") > MENU_LINKS * F.col("chars")
    return common.join(orders, ["host", "vector"]).groupBy("host").agg(
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("fixed"), F.collect_list(F.when(menu, F.col("token"))).alias("menus")
    )


def article_text(html: str, fixed: frozenset[int] = frozenset(), menus: frozenset[int] = frozenset()) -> str:
    """The article's blocks, joined by blank lines.

    If the page has ``article`` or ``main`` elements, only their content counts.
    """
    page = [b for b in blocks(html) if not b.outside]
    if any(b.in_article for b in page):
        page = [b for b in page if b.in_article]
    if menus:
        page = [b for b in page if not b.path or b.path[-1] not in menus]
    if fixed:
        slots = [b for b in page if _text_token(b) not in fixed]
        if sum(len(b.text) for b in slots) >= (1 - COPIED) * sum(len(b.text) for b in page):
            page = slots
    return "\n\n".join(b.text for b in page)


@F.arrow_udf(T.StringType())
def _article_texts(html: pa.Array, fixed: pa.Array, menus: pa.Array) -> pa.Array:
    texts, known = [], {}
    for page, *template in zip(html, fixed, menus):
        lists = tuple(tuple(t.as_py() or ()) for t in template)
        if lists not in known:
            known = {lists: [frozenset(t) for t in lists]}
        texts.append(article_text(page.as_py() or "", *known[lists]))
    return pa.array(texts, pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``); other columns are ignored.

    A null or empty page has an empty text. White space within a block is one space,
    character references are decoded, and blocks are joined by blank lines. Pages
    without a host, and hosts with few pages, are judged by the names of elements
    alone. Repeated rows are pages of their own.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"))
    known = rows.join(materialize(site_templates(pages), "site-templates"), "host", "left")
    read = known.select("page_id", "url", _article_texts.asNondeterministic()("html", "fixed", "menus").alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def main_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article texts of the ``pages`` table."""
    return main_texts(read_table(spark, tables_dir, "pages"))
