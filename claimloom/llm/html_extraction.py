"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, SIGMOD 2003).

Tokens generated by the same part of a template have matching counts on every page, so tokens with the same occurrence
vector across a host's pages form an equivalence class. A frequent class is valid if its tokens always appear in the
same order and in the same slot of an enclosing class. The nested valid classes make up the template. Text in its slots
is page-specific, and the article is the element containing most of it. A class repeated a variable number of times is
a loop. Multi-field loops, such as user comments, are ignored when locating the article, regardless of their length.

Occurrence vectors are compared by a signature that is partially aggregated before the shuffle, and each page is
validated independently. No task collects all of a host's pages, and pages are shuffled only if the templates are too
large to broadcast.
"""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from claimloom.llm.batches import make_row_udf
from claimloom.llm.expressions import sanitize_text
from claimloom.llm.frames import ROW_COLUMN, unpack_columns, pack_columns
from claimloom.llm.markup import Block, Element, Page, is_tag_token, parse_page
from claimloom.operators.joins import join_by_size
from claimloom.sources.scratch import stage

# The article is the innermost element containing at least this fraction of the page-specific, non-link text.
ARTICLE_SHARE = 0.7
CONTAINER_TAGS = frozenset(
    ["", "article", "body", "center", "div", "form", "main", "section", "td"]
)
# An element containing one of these headings counts as main content, even if a loop generates it.
SECTION_HEADINGS = frozenset(["h1", "h2", "h3"])
# With fewer pages than this, articles may share a sentence by chance.
MIN_CONFIDENT_PAGES = 5
# Template text inside an article is treated as a notice up to this length. If it is longer and makes up most of the
# article, the pages are treated as duplicates.
MAX_NOTICE_LENGTH = 200


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add `text`: the article extracted from `html`, one block per line, with entities decoded and whitespace collapsed.

    `templates` is the output of `deduce_templates` and is inferred from `pages` by default. Template text, boilerplate
    identified by markup (menus, ads, forms, comments, etc.) and content outside the article are excluded.

    Pages without a template, such as a host's only page or one with a null `url`, are processed using markup alone.
    Null or empty `html` yields empty text, and pages are parsed in full regardless of length or depth. Duplicate rows
    are preserved, and empty input returns no rows. An existing `text` column is replaced; other columns pass through.
    """
    templates = deduce_templates(pages) if templates is None else templates
    tokens = templates.select(
        "host", "pages", "is_loop", explode("tokens").alias("token")
    )
    is_text = ~is_tag_token(col("token"))
    token_filters = {
        "fixed": is_text,
        "sure": is_text & (col("pages") >= MIN_CONFIDENT_PAGES),
        "looped": ~is_text & col("is_loop"),
    }
    token_lists = (
        collect_list(when(condition, col("token"))).alias(name)
        for name, condition in token_filters.items()
    )
    by_host = tokens.groupBy("host").agg(*token_lists)
    joined = join_by_size(
        pack_columns(pages),
        stage(by_host),
        {"host": _extract_host(col(ROW_COLUMN)["url"])},
        "left",
    )
    text = make_row_udf(_extract_page_text, "string")(
        sanitize_text(col(ROW_COLUMN)["html"]), *token_filters
    )
    return unpack_columns(joined.withColumn("text", text), "text")


def deduce_templates(pages: DataFrame, min_support: float = 0.25) -> DataFrame:
    """Return the valid equivalence classes per `host`: `class_id`, `tokens`, page count (`pages`) and nesting.

    A class is nested in class `parent_id`, after `slot` of the parent's tokens; both are null for a top-level class.
    A class must contain a tag token and occur on at least two distinct pages and at least a `min_support` fraction of
    its host's pages. This bounds the template size by the average page size divided by `min_support`, regardless of
    the host's page count. `is_loop` is true if the class's occurrence count varies across the pages that contain it.
    """
    parsed = make_row_udf(
        _tokenize_page, "struct<tokens array<long>, counts map<long, int>>"
    )(sanitize_text("html"))
    tokenized = (
        pages.select(_extract_host(col("url")).alias("host"), parsed.alias("read"))
        .dropna()
        .select("host", "read.*")
    )
    tokenized = stage(
        tokenized.withColumn("page", xxhash64("host", "tokens")).dropDuplicates(
            ["page"]
        )
    )
    classes = stage(_find_frequent_classes(tokenized, min_support))

    by_host = classes.groupBy("host").agg(
        collect_list(struct("class_id", "pages", "tokens")).alias("classes")
    )
    placement_udf = make_row_udf(
        _find_class_placements,
        "array<struct<class_id long, ordering long, parent_id long, slot int>>",
    )
    placements = join_by_size(tokenized, stage(by_host), ["host"]).withColumn(
        "found", placement_udf("tokens", "classes")
    )
    distinct_placements = placements.select("host", inline("found")).distinct()
    is_valid = (count("*") == 1) & (count("ordering") == 1)
    nesting = distinct_placements.groupBy("host", "class_id").agg(
        is_valid.alias("is_valid"),
        F.min("parent_id").alias("parent_id"),
        F.min("slot").alias("slot"),
    )
    return classes.join(
        nesting.where("is_valid").drop("is_valid"), ["host", "class_id"]
    )


def _extract_host(url: Column) -> Column:
    host = regexp_extract(
        lower(trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(host, lit(""))


def _find_frequent_classes(tokenized: DataFrame, min_support: float) -> DataFrame:
    """Group frequent tokens by occurrence vector, using the XOR of their (page, count) hashes as its signature."""
    occurrences = tokenized.select(
        "host", "page", explode("counts").alias("token", "uses")
    )
    signature = bit_xor(xxhash64("page", "uses")).alias("class_id")
    is_loop = (F.min("uses") < F.max("uses")).alias("is_loop")
    tokens = occurrences.groupBy("host", "token").agg(
        signature, is_loop, count("*").alias("pages")
    )
    tokens = tokens.where(col("pages") > 1)
    page_counts = tokenized.groupBy("host").agg(count("*").alias("host_pages"))
    frequent = join_by_size(tokens, page_counts, ["host"]).where(
        col("pages") >= min_support * col("host_pages")
    )
    class_tokens = sort_array(collect_list("token")).alias("tokens")
    classes = frequent.groupBy("host", "class_id", "pages", "is_loop").agg(class_tokens)
    return classes.where(exists("tokens", is_tag_token))


def _tokenize_page(source: str) -> tuple[list[int], dict[int, int]]:
    tokens = parse_page(source).tokens
    return tokens, Counter(tokens)


def _find_class_placements(tokens: list[int], classes: list[dict]) -> list[tuple]:
    """Return the class placements on one page: class ID, token order hash (None if invalid), parent ID and slot."""
    class_by_token = {
        token: row["class_id"] for row in classes for token in row["tokens"]
    }
    priorities = {
        row["class_id"]: (row["pages"], len(row["tokens"]), row["class_id"])
        for row in classes
    }
    sequences: dict[int, list[int]] = {}
    for token in filter(class_by_token.__contains__, tokens):
        sequences.setdefault(class_by_token[token], []).append(token)
    orders = {}
    for class_id, sequence in sequences.items():
        order = list(dict.fromkeys(sequence))
        if sequence == order * (len(sequence) // len(order)):
            orders[class_id] = order

    while True:
        nesting, conflict = _infer_nesting(
            (
                class_by_token[token]
                for token in tokens
                if class_by_token.get(token) in orders
            ),
            orders,
        )
        if not conflict:
            invalid = [
                (class_id, None, None, None)
                for class_id in sequences
                if class_id not in orders
            ]
            return [
                (class_id, hash(tuple(orders[class_id])), parent_id, slot)
                for class_id, parent_id, slot in nesting
            ] + invalid
        del orders[min(conflict, key=priorities.get)]


def _infer_nesting(
    class_ids: Iterable[int], orders: dict[int, list[int]]
) -> tuple[set[tuple], tuple[int, ...]]:
    """Given each token's class ID, return each class with its parent and slot, or the first improperly nested pair."""
    nesting, tokens_seen = set(), {}
    for class_id in class_ids:
        innermost = next(reversed(tokens_seen), None)
        if class_id not in tokens_seen:
            nesting.add((class_id, innermost, tokens_seen.get(innermost)))
        elif class_id != innermost:
            return set(), (class_id, innermost)
        tokens_seen[class_id] = tokens_seen.get(class_id, 0) + 1
        if tokens_seen[class_id] == len(orders[class_id]):
            del tokens_seen[class_id]
    return nesting, ()


def _extract_page_text(
    source: str,
    fixed: list[int] | None,
    sure: list[int] | None,
    looped: list[int] | None,
) -> str:
    page, fixed, sure = parse_page(source), set(fixed or ()), set(sure or ())
    blocks = [block for block in page.blocks if not block.holder.is_furniture]
    slots = [
        block for block in blocks if block.token not in fixed or block.holder.in_article
    ] or blocks
    article = _find_article_element(
        page, _exclude_record_slots(page, slots, set(looped or ()))
    )

    subtree = {article}
    for element in page.elements[1:]:
        if element.parent.holder in subtree:
            subtree.add(element)
    if not article.in_article:
        has_title = any(
            block.holder.tag == "h1" and block.holder in subtree for block in slots
        )
        article_blocks = (
            block
            for block in slots
            if block.holder in subtree or (block.holder.tag == "h1" and not has_title)
        )
        return "\n".join(
            block.text
            for block in article_blocks
            if block.prose or block.holder.tag == "h1"
        )

    blocks = [block for block in blocks if block.holder in subtree]
    content = [block for block in blocks if block.token not in sure]
    content_len = sum(len(block.text) for block in content)
    is_duplicate = not content or sum(
        len(block.text) for block in blocks
    ) - content_len > max(content_len, MAX_NOTICE_LENGTH)
    return "\n".join(block.text for block in (blocks if is_duplicate else content))


def _exclude_record_slots(
    page: Page, slots: list[Block], looped: set[int]
) -> list[Block]:
    """Drop the slots inside repeated records.

    Keep all slots if the remainder has less non-link text than an average record, as it is too short to be an article.
    """
    records = _find_records(page, slots, looped)
    record_elements = set(records)
    for element in page.elements[1:]:
        if element.parent.holder in record_elements:
            record_elements.add(element)
    content_slots = [block for block in slots if block.holder not in record_elements]
    content_len = sum(
        block.prose
        for block in content_slots
        if block.holder.tag not in SECTION_HEADINGS
    )
    total_record_len = sum(
        block.prose for block in slots if block.holder in record_elements
    )
    return content_slots if content_len * len(records) >= total_record_len else slots


def _find_records(page: Page, slots: list[Block], looped: set[int]) -> list[Element]:
    """Return loop-generated elements that have multiple fields, such as an author and a comment, but no heading."""
    first_field = {block.holder: block.holder.path for block in slots}
    multi_field = set()
    with_heading = {
        block.holder for block in slots if block.holder.tag in SECTION_HEADINGS
    }
    for element in filter(first_field.__contains__, reversed(page.elements[1:])):
        parent = element.parent.holder
        field = first_field[element]
        if first_field.setdefault(parent, field) != field or element in multi_field:
            multi_field.add(parent)
        if element in with_heading:
            with_heading.add(parent)
    return [
        element
        for element in multi_field - with_heading
        if element.start_token in looped
    ]


def _find_article_element(page: Page, slots: list[Block]) -> Element:
    """Return the `article` element with the most non-link slot text, preferring those marked as main content.

    If no `article` has any such text, fall back to the innermost container with at least `ARTICLE_SHARE` of it.
    """
    text_lengths: Counter[Element] = Counter()
    for block in slots:
        text_lengths[block.holder] += block.prose
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent.holder] += text_lengths[element]
    if articles := [
        element
        for element in page.elements
        if element.tag == "article" and text_lengths[element]
    ]:
        return max(
            articles, key=lambda element: (element.holds_story, text_lengths[element])
        )
    root = page.elements[0]
    parents = {
        element.parent.holder for element in page.elements[1:] if text_lengths[element]
    }
    for element in reversed(page.elements):
        if (
            element in parents
            and element.tag in CONTAINER_TAGS
            and text_lengths[element] >= ARTICLE_SHARE * text_lengths[root]
        ):
            return element
    return root
