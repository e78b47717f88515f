"""Extract article text from web pages by inferring each host's template.

A token is a tag or text block at a given DOM path. Its occurrence vector holds its count on each of
the host's pages. Tokens generated by the same part of a template co-occur, so they share a vector
and form an equivalence class. Frequent, properly nested classes make up the template, and the
remaining text fills its slots. (Arasu and Garcia-Molina, "Extracting structured data from web
pages", 2003.) The article is the part of the template whose slots hold most of the prose
(non-link text).

Vectors are compared by a sum of hashes aggregated in Spark, so no task has to collect all of a
host's pages.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm import skew, tasks
from tickmark.llm.html_parsing import Block, Page, Path
from tickmark.sources import scratch

# Pages that share more than this fraction of their prose indicate duplicates, not a template.
MAX_FIXED_SHARE = 0.8
# Link density above which a slot is classified as a link list.
MAX_LINK_SHARE = 0.8
# Weight given to prose in repeated records, such as comments and teasers, when locating the article.
RECORD_WEIGHT = 0.2
# Minimum fraction of the enclosing element's prose that an element needs to be selected as the main
# content. The lower threshold applies to `article` and `main` elements.
DOMINANT_SHARE = 2 / 3
DECLARED_SHARE = 0.2

PARAGRAPH_TAGS = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split())
TOKEN_SCHEMA = "host long, token long, parent long, is_text boolean"
SUM_COLUMNS = ["pages", "occurrences", "vector", "prose", "link_chars"]


@dataclass(frozen=True)
class Template:
    """The inferred page template of a host.

    `fixed` holds the static text tokens, `link_lists` the link list slots and `prose` each slot's
    weighted mean prose length. `optional` is the subset of `fixed` found on only some pages, and
    `recurring` holds frequent text tokens that are data rather than template text.
    """

    fixed: frozenset[int] = frozenset()
    link_lists: frozenset[int] = frozenset()
    prose: dict[int, float] = field(default_factory=dict)
    optional: frozenset[int] = frozenset()
    recurring: frozenset[int] = frozenset()

    def to_json(self) -> str:
        parts = (
            self.fixed,
            self.link_lists,
            self.prose.items(),
            self.optional,
            self.recurring,
        )
        return json.dumps([sorted(part) for part in parts])

    @classmethod
    @lru_cache(maxsize=256)
    def from_json(cls, payload: str | None) -> "Template":
        fixed, link_lists, prose, *rest = (
            json.loads(payload) if payload else ([], [], [])
        )
        return cls(
            frozenset(fixed), frozenset(link_lists), dict(prose), *map(frozenset, rest)
        )


def extract_articles(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Extract the article from each row's `html` and return `page_id`, `url` and `text`.

    An equivalence class belongs to the template if it occurs on at least `min_pages` pages and
    `min_share` of the host's pages. Its text is not treated as template text if those pages are all
    duplicates of one article. Pages without a template (e.g. the host has too few pages or the url
    is null) are extracted using only their own structure.

    Elements marked as boilerplate, such as menus, ads and comments, are also removed. Blocks are
    unescaped, trimmed and joined with single spaces. Null or empty html yields empty text.
    Duplicate rows and rows with null ids are preserved; other columns are ignored.
    """
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)", 1
    )
    source = F.coalesce(F.make_valid_utf8(F.col("html").cast("string")), F.lit(""))
    df = pages.select(
        "page_id",
        "url",
        F.when(host != "", F.xxhash64(host))
        .otherwise(F.xxhash64("page_id", source))
        .alias("host"),
        source.alias("html"),
    )
    templates = _infer_host_templates(df, min_pages, min_share)
    df = skew.salted_join(df, templates, "host", ["page_id", "url"], "left")

    def extract_batch(batch: pa.StructArray) -> tasks.Columns:
        pairs = zip(*[column.to_pylist() for column in batch.flatten()])
        return [
            [
                extract_article(Page(html), Template.from_json(template))
                for html, template in pairs
            ]
        ]

    df = df.select("page_id", "url", F.struct("html", "template").alias("page"))
    return tasks.map_column(df, "page", extract_batch, "text string")


def infer_template(
    tokens: list[dict], copied_tokens: frozenset[int] = frozenset()
) -> Template:
    """Group a host's frequent tokens into equivalence classes and nest the valid ones top-down.

    A class is valid if it contains tags and all of its outermost tags are nested in a single valid
    class. Its text tokens are fixed if they are inside its tags. Text that merely co-occurs is
    treated as data, as are `copied_tokens`, which appear only in duplicates of one article.
    """
    children = defaultdict(list)
    for token in tokens:
        token["class"] = token["pages"], token["occurrences"], token["vector"]
        if token["token"] not in copied_tokens:
            children[token["parent"]].append(token)
    class_sizes = Counter(token["class"] for token in tokens if not token["is_text"])

    fixed = set()
    link_lists = set()
    prose = {}
    parent_classes = {}
    queue = [(root, (root["class"],), 1.0) for root in children[None]]
    for slot, classes, weight in queue:
        slot_fixed = [
            t for t in children[slot["token"]] if t["is_text"] and t["class"] in classes
        ]
        fixed.update(token["token"] for token in slot_fixed)
        chars, link_chars = [
            slot[name] - sum(t[name] for t in slot_fixed) for name in SUM_COLUMNS[-2:]
        ]
        prose[slot["token"]] = round(weight * chars / slot["pages"], 1)
        if link_chars > MAX_LINK_SHARE * (chars + link_chars):
            link_lists.add(slot["token"])
        for tag in (token for token in children[slot["token"]] if not token["is_text"]):
            if tag["class"] in classes:
                queue.append((tag, classes, weight))
            elif parent_classes.setdefault(tag["class"], classes[-1]) == classes[-1]:
                is_record = (
                    class_sizes[tag["class"]] > 2 and tag["occurrences"] > tag["pages"]
                )
                nested_classes = (*classes, tag["class"])
                queue.append(
                    (tag, nested_classes, RECORD_WEIGHT if is_record else weight)
                )

    total_prose = sum(token["prose"] for token in tokens if not token["is_text"])
    if (
        sum(t["prose"] for t in tokens if t["token"] in fixed)
        > MAX_FIXED_SHARE * total_prose
    ):
        return Template()
    total_pages = max((token["pages"] for token in tokens), default=0)
    text_page_counts = {
        token["token"]: token["pages"] for token in tokens if token["is_text"]
    }
    optional = frozenset(
        token for token in fixed if text_page_counts[token] < total_pages
    )
    recurring = frozenset(text_page_counts) - fixed
    return Template(frozenset(fixed), frozenset(link_lists), prose, optional, recurring)


def extract_article(page: Page, template: Template) -> str:
    """Return the page's main content text, prepending the preceding headline if it has none."""
    return " ".join(block.text for block in _article_blocks(page, template))


def _article_blocks(page: Page, template: Template) -> list[Block]:
    blocks = [
        block
        for block in _non_boilerplate_blocks(page)
        if block.token not in template.fixed
    ]
    prose, link_chars = Counter(), Counter()
    for block in blocks:
        prose[block.path] += len(block.text) - block.link_chars
        link_chars[block.path] += block.link_chars

    def is_link_list(path: Path) -> bool:
        if path.token in template.prose:
            return path.token in template.link_lists
        return path.count > 2 and link_chars[path] * (1 - MAX_LINK_SHARE) > prose[path]

    weights = Counter(
        {path: template.prose.get(path.token, prose[path]) for path in prose}
    )
    main_paths = _descendants(
        page, {_find_main_content_path(page, _subtree_totals(page, weights))}
    )
    slots = {
        path
        for path in main_paths & set(prose)
        if path.tag == "h1" or not is_link_list(path)
    }
    indices = [i for i, block in enumerate(blocks) if block.path in slots]
    if indices and not any(path.tag == "h1" for path in slots):
        indices[:0] = [i for i in range(indices[0]) if blocks[i].path.tag == "h1"][-1:]
    return [blocks[i] for i in indices]


def _infer_host_templates(df: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return each host's inferred `template` and its page count as `uses`.

    The number of tokens collected per host is at most its mean tokens per page / `min_share`.
    """
    pages = df.select("host", F.xxhash64("page_id", "html").alias("page"), "html")
    schema = ", ".join([TOKEN_SCHEMA, *[f"{name} long" for name in SUM_COLUMNS]])
    tokens = scratch.table(
        tasks.map_batches(pages, _count_tokens, schema)
        .groupBy("host", "token", "parent", "is_text")
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        .filter(F.col("pages") >= min_pages)
    )
    hosts = tokens.groupBy("host").agg(
        F.max("pages").alias("total"), F.count("*").alias("uses")
    )
    frequent_tokens = scratch.table(
        skew.salted_join(tokens, hosts, "host", ["token"])
        .filter(F.col("pages") >= min_share * F.col("total"))
        .groupBy("host", F.col("total").alias("uses"))
        .agg(F.sort_array(F.collect_list(F.struct(*tokens.columns))).alias("tokens"))
    )

    def infer_batch(batch: pa.StructArray) -> tasks.Columns:
        pairs = ((row["tokens"].as_py(), row["copied"].as_py() or []) for row in batch)
        return [
            [
                infer_template(stats, frozenset(copied)).to_json()
                for stats, copied in pairs
            ]
        ]

    host_tokens = frequent_tokens.join(
        _find_copied_texts(df, frequent_tokens), "host", "left"
    )
    host_tokens = host_tokens.select(
        "host", "uses", F.struct("tokens", "copied").alias("found")
    )
    return tasks.map_column(host_tokens, "found", infer_batch, "template string")


def _find_copied_texts(df: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return each host's `copied` tokens: text that looks fixed but occurs with only one article.

    Articles are extracted with a draft template, and only for hosts whose draft has optional text.
    """

    def infer_drafts(token_lists: pa.Array) -> tasks.Columns:
        templates = (infer_template(tokens.as_py()) for tokens in token_lists)
        return [
            [
                template.to_json() if template.optional else None
                for template in templates
            ]
        ]

    drafts = tasks.map_column(
        frequent_tokens, "tokens", infer_drafts, "draft string"
    ).filter("draft is not null")
    pages = skew.salted_join(df, drafts, "host", ["page_id", "url"])
    schema = "host long, token long, article long"
    return (
        tasks.map_batches(
            pages.select("host", "html", "draft"), _articles_by_text, schema
        )
        .groupBy("host", "token")
        .agg((F.min("article") == F.max("article")).alias("is_copied"))
        .filter("is_copied")
        .groupBy("host")
        .agg(F.collect_list("token").alias("copied"))
    )


def _articles_by_text(batch: pa.RecordBatch) -> tasks.Columns:
    """Return the distinct (host, token, article hash) combinations for optional text tokens.

    If an article is nearly all recurring text, only that text is hashed, so near-duplicates that
    differ in a detail such as a date get the same hash.
    """
    rows = set()
    for host, html, draft in zip(*[column.to_pylist() for column in batch.columns]):
        page, template = Page(html), Template.from_json(draft)
        blocks = _article_blocks(page, template)
        recurring = [block for block in blocks if block.token in template.recurring]
        if sum(len(b.text) for b in recurring) > MAX_FIXED_SHARE * sum(
            len(b.text) for b in blocks
        ):
            blocks = recurring
        article_hash = hash(tuple(block.token for block in blocks))
        rows.update(
            (host, b.token, article_hash)
            for b in page.blocks
            if b.token in template.optional
        )
    return tasks.rows_to_columns(rows, 3)


def _count_tokens(batch: pa.RecordBatch) -> tasks.Columns:
    """Pre-aggregate `SUM_COLUMNS` by token. A tag's character counts exclude its descendants."""
    totals = {}
    for host, page_hash, html in zip(*[column.to_pylist() for column in batch.columns]):
        page = Page(html)
        stats = {
            p.token: [p.parent and p.parent.token, False, p.count, 0, 0]
            for p in page.paths
        }
        for block in page.blocks:
            stats.setdefault(block.token, [block.path.token, True, 0, 0, 0])[2] += 1
        for block in _non_boilerplate_blocks(page):
            for counts in stats[block.token], stats[block.path.token]:
                counts[3] += len(block.text) - block.link_chars
                counts[4] += block.link_chars
        for token, (parent, is_text, count, prose, link_chars) in stats.items():
            key = host, token, parent, is_text
            values = 1, count, hash((page_hash, count)) >> 34, prose, link_chars
            totals[key] = (
                [a + b for a, b in zip(totals[key], values)]
                if key in totals
                else values
            )
    return *tasks.rows_to_columns(totals, 4), *tasks.rows_to_columns(
        totals.values(), len(SUM_COLUMNS)
    )


def _non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks that are not inside an element marked as boilerplate.

    Markers on an element that contains the headline and most of the text are ignored, since they
    describe the page layout (e.g. class "has-sidebar"). Headlines in an article's header are kept.
    """
    chars = Counter()
    for block in page.blocks:
        chars[block.path] += len(block.text) - block.link_chars
    chars = _subtree_totals(page, chars)
    titles = _subtree_totals(
        page, Counter(path for path in page.paths if path.tag in ("h1", "main"))
    )
    boilerplate_paths = {
        path
        for path in page.paths
        if path.is_furniture
        and (
            path.tag == "header"
            or not titles[path]
            or 2 * chars[path] <= chars[page.paths[0]]
        )
    }
    excluded = _descendants(page, boilerplate_paths)
    for path in page.paths:
        if (
            path.tag == "h1"
            and path.parent.tag == "header"
            and path.parent.parent not in excluded
        ):
            if path.parent.parent.tag in ("article", "main"):
                excluded.discard(path)
    return [block for block in page.blocks if block.path not in excluded]


def _find_main_content_path(page: Page, weights: Counter) -> Path:
    """Descend into `main`, `article` or dominant elements until one directly holds paragraphs."""
    current = page.paths[0]
    for tag in ("main", "article"):
        candidate = max(
            (p for p in page.paths if p.tag == tag), key=weights.get, default=None
        )
        if candidate and weights[candidate] >= DECLARED_SHARE * weights[current]:
            current = candidate
    while current.tag != "article":
        children = [path for path in current.children.values() if weights[path]]
        best_child = max(children, key=weights.get, default=None)
        if (
            not best_child
            or best_child.tag in PARAGRAPH_TAGS
            or weights[best_child] < DOMINANT_SHARE * weights[current]
            or (current.parent and any(path.tag == "p" for path in children))
        ):
            break
        current = best_child
    return current


def _subtree_totals(page: Page, values: Counter) -> Counter:
    """Sum `values` over each path and its descendants."""
    totals = Counter({path: values.get(path, 0) for path in page.paths})
    for path in reversed(page.paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _descendants(page: Page, roots: set[Path]) -> set[Path]:
    """Return `roots` and all of their descendants."""
    descendants = set(roots)
    for path in page.paths:
        if path.parent in descendants:
            descendants.add(path)
    return descendants
