"""Main text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass gives each block a one-letter label based on its length, link density and stop-word density:
good, bad, or one of two undecided classes, short and near-good. Blocks inside a marked-up article get
uppercase labels. The second pass resolves each run of undecided blocks from its decided neighbours.
Only the HTML parsing runs in Python, and there is no shuffle.

Pages are never truncated, and blocks are not deduplicated. Duplicate rows are preserved, empty input
gives empty output, and the result column overwrites an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    instr,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    reverse,
    rpad,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from signalframe.llm.columns import let, with_struct_fields
from signalframe.llm.markup import ARTICLE, FURNITURE, parse_page
from signalframe.llm.texts import make_text_udf

SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.12, 0.18
MAX_LINK_DENSITY = 0.3
MAX_ARTICLE_LINK_DENSITY = 0.7

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the
    their there they this to was we were which will with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in
    ist mit nach nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour que
    qui sa se son sont sur un une vous
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus un una y
    """.split())

BLOCKS_SCHEMA = "blocks array<struct<text: string, link_chars: int, zone: string, is_heading: boolean>>"


def extract_main_text(
    pages: DataFrame, html: str = "html", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, in order and separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. A page that
    is null, empty or has no main text gives an empty string.
    """

    def build_main_text(blocks: Column) -> Column:
        labels = array_join(
            transform(blocks, lambda block: _classify_block(block, stop_words)), ""
        )
        keep_flags = split(
            _resolve_labels_by_context(let(labels, _adjust_labels_for_page)), ""
        )
        content_blocks = let(
            keep_flags,
            lambda flags: F.filter(blocks, lambda _, index: flags[index] == "1"),
        )
        return array_join(content_blocks["text"], "\n\n")

    blocks = make_text_udf(_parse_blocks, BLOCKS_SCHEMA)(html)["blocks"]
    return with_struct_fields(pages, struct(let(blocks, build_main_text).alias("text")))


def _parse_blocks(pages: list[bytes]) -> tuple[list]:
    return ([parse_page(page.decode("utf-8-sig", "replace")).blocks for page in pages],)


def _classify_block(block: Column, stop_words: Collection[str]) -> Column:
    """Label a block ``g`` (good), ``b`` (bad), ``s`` (short), ``n`` (near-good) or ``f`` (boilerplate zone).

    Blocks inside an article are labelled ``G``, ``B`` or ``S``.
    """
    length = F.length(block["text"])
    words = split(block["text"], r"[ ,.;:!?]+")
    link_density = block["link_chars"] / length
    case_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    stop_density = let(
        words,
        lambda tokens: size(F.filter(tokens, lambda w: w.isin(case_variants)))
        / size(tokens),
    )
    article_label = (
        when((link_density > MAX_ARTICLE_LINK_DENSITY) & ~block["is_heading"], "B")
        .when((length >= SHORT_CHARS) & (stop_density >= LOW_STOP_DENSITY), "G")
        .otherwise("S")
    )
    is_prose = (block["link_chars"] == 0) & (
        block["is_heading"] | block["text"].rlike(r"[.!?]$")
    )
    return (
        when(block["zone"] == FURNITURE, "f")
        .when(block["zone"] == ARTICLE, article_label)
        .when(
            (link_density > MAX_LINK_DENSITY)
            | ((length < LONG_CHARS) & block["text"].contains("©")),
            "b",
        )
        .when(length < SHORT_CHARS, when(is_prose, "n").otherwise("s"))
        .when((length >= LONG_CHARS) & (stop_density >= HIGH_STOP_DENSITY), "g")
        .when(block["is_heading"] | (stop_density >= LOW_STOP_DENSITY), "n")
        .when(is_prose, "s")
        .otherwise("b")
    )


def _adjust_labels_for_page(letters: Column) -> Column:
    """Restrict the content to the marked-up article, unless all good blocks are outside it.

    If the page has neither an article nor a good block, promote near-good blocks to good.
    """
    has_article = letters.contains("G") | (
        letters.contains("S") & ~letters.contains("g")
    )
    return (
        when(has_article, translate(letters, "gsn", "bbb"))
        .when(letters.contains("g"), lower(letters))
        .otherwise(translate(letters, "n", "g"))
    )


def _resolve_labels_by_context(letters: Column) -> Column:
    """Return a mask string with ``1`` for each block to keep and ``0`` for each block to drop.

    Undecided blocks are kept between two good blocks and dropped between two bad ones. Between a good and
    a bad block, they are kept from the good side up to the furthest near-good block. Article boundaries
    count as good, so undecided blocks in an article are dropped only if link lists enclose them.
    """

    def resolve_run(runs: Column, run: Column, index: Column) -> Column:
        prev_run = get(runs, index - 1)
        next_run = get(runs, index + 1)
        length = F.length(run)

        def keep_through_near_good(run_from_bad_side: Column) -> Column:
            n_kept = when(
                run.contains("n"), length - instr(run_from_bad_side, "n") + 1
            ).otherwise(0)
            return rpad(repeat(lit("1"), n_kept), length, "0")

        keep_all = repeat(lit("1"), length)
        drop_all = repeat(lit("0"), length)
        return (
            when(run.isin("g", "G"), keep_all)
            .when(run.isin("b", "B", "f"), drop_all)
            .when(
                run.startswith("S"),
                when((prev_run == "B") & (next_run == "B"), drop_all).otherwise(
                    keep_all
                ),
            )
            .when((prev_run == "g") & (next_run == "g"), keep_all)
            .when(prev_run == "g", keep_through_near_good(reverse(run)))
            .when(next_run == "g", reverse(keep_through_near_good(run)))
            .otherwise(drop_all)
        )

    runs = regexp_extract_all(letters, lit("[sn]+|S+|."), 0)
    return array_join(
        let(
            runs,
            lambda bound_runs: transform(bound_runs, partial(resolve_run, bound_runs)),
        ),
        "",
    )
