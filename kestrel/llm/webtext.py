"""Extract the main text of web pages with container paths that the pages of a host agree on.

Pages of one host share a template, and single pages mislead.  So every page first votes for
the container that holds most of its running text, widened to the article around it and named
by its generalised path of tags and classes.  Spark counts the votes per host, and each page is then extracted again from the
containers with the winning path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

# markup: comments, declarations, tags with quoted attributes, and broken tags up to the next >
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose text continues the block around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that divide a page into regions and name a path.
CONTAINERS = frozenset("article blockquote body center div main section table tbody td tr".split())
#: Containers that mark a whole text, with its title, lead, quotes and tables.
WHOLE = frozenset("article main".split())
#: Blocks with so many words outside links are running text.
RUNNING_WORDS = 10
#: Elements that never hold main text.
DROPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select svg template".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|repl(?:y|ies)|respond|search|share|sharing|sidebar|"
    r"social|sponsor(?:ed)?|subscribe|toolbar|widget)s?(?:$|[\s_-])",
    re.I,
)
#: Beginnings of class names that tell what a container has or lacks, not what it is.
_LAYOUT = re.compile(r"(?:has|with|without|no|hide|show)[_-]", re.I)
_DIGITS = re.compile(r"\d+")


def _is_clutter(marks: str, in_article: bool) -> bool:
    """Whether a class, id or role marks clutter; the header of an article holds its title."""
    names = [n for n in marks.split() if not _LAYOUT.match(n) and not (in_article and n.lower().endswith("header"))]
    return bool(CLUTTER.search(" ".join(names)))


def _blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """``(container path, text, characters in links)`` of every block outside clutter, in page order."""
    # open elements and by how much they deepen the dropped part of the page; main content ends it
    stack: list[tuple[str, int]] = []
    path: list[str] = []
    text: list[str] = []
    dropped = links = linked = at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        found, linked = linked, 0
        if words:
            yield tuple(path), words, found

    while at < len(page):
        tag = _MARKUP.search(page, at)
        end = tag.start() if tag else len(page)
        if not dropped and end > at:
            text.append(page[at:end])
            linked += links and end - at
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in RAW and not closing:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if closing or not _is_clutter(" ".join(filter(None, sum(_CLASS.findall(attributes), ()))), False):
                if not any(n == name for n, _ in stack):
                    continue
        elif not dropped:
            yield from block()
        if name in VOID:
            continue
        if closing:
            if any(n == name for n, _ in stack):
                while stack:
                    opened, drops = stack.pop()
                    dropped -= drops
                    if opened in CONTAINERS:
                        path.pop()
                    if opened == name:
                        break
        elif name in CONTAINERS or name in DROPPED or name == "header" or attributes:
            marks = " ".join(filter(None, sum(_CLASS.findall(attributes), ())))
            in_article = any(p.startswith("article") for p in path)
            drops = int(name in DROPPED or (name != "body" and _is_clutter(marks, in_article)) or (name == "header" and not in_article))
            if name == "main":
                drops = -dropped
            if not drops and name not in CONTAINERS:
                continue
            stack.append((name, drops))
            dropped += drops
            if name in CONTAINERS:
                path.append(".".join([name, *sorted(_DIGITS.sub("0", marks).lower().split())]))
    if not dropped:
        yield from block()


def widen(path: tuple[str, ...], blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The path of the whole text that the containers with ``path`` are a part of.

    That is the outermost article or main container around them.  Without one it is the
    highest container up to which all text beside the inner containers is mostly running text.
    """
    for depth, name in enumerate(path, 1):
        if name.split(".")[0] in WHOLE:
            return path[:depth]
    widest = path
    for depth in range(len(path) - 1, 0, -1):
        own = [(text, linked) for where, text, linked in blocks if where == path[:depth]]
        running = sum(len(text) for text, linked in own if 2 * linked < len(text) and len(text.split()) >= RUNNING_WORDS)
        if 2 * running < sum(len(text) for text, _ in own):
            break
        if own:
            widest = path[:depth]
    return widest


def best_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, float] | None:
    """The path of the text around the containers that hold most running text, and their score.

    Half of a container's text counts for its parent.
    """
    scores: dict[tuple[str, ...], float] = {}
    for path, text, linked in blocks:
        value = float(len(text) - 2 * linked)
        for up in range(3):
            if len(path) > up:
                scores[path[: len(path) - up]] = scores.get(path[: len(path) - up], 0.0) + value / 2**up
    if not scores:
        return None
    path, score = max(scores.items(), key=lambda s: (s[1], s[0]))
    return ">".join(widen(path, blocks)), score


def main_text(page: str, path: str | None) -> str:
    """Text of the containers with ``path`` and all inside them; of the page's own best without such."""
    blocks = list(_blocks(page))
    inside = [text for where, text, _ in blocks if path and (">".join(where) + ">").startswith(path + ">")]
    if not inside:
        own = best_path(blocks)
        inside = [text for where, text, _ in blocks if not own or (">".join(where) + ">").startswith(own[0] + ">")]
    return " ".join(inside)


def _per_row(function: Callable[..., tuple], names: list[str], types: list[pa.DataType]) -> Callable:
    """Apply ``function`` to the columns before the last ``len(names)`` result columns, row by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path that most pages of each host vote for.

    Ties go to the path with more text, then to the later one in code-point order.
    """
    vote = lambda host, page: (host, *(best_path(list(_blocks(page or ""))) or (None, None)))
    votes = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(
        _per_row(vote, ["host", "path", "score"], [pa.string(), pa.string(), pa.float64()]), "host string, path string, score double"
    )
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    return materialize(counted.groupBy("host").agg(F.max(F.struct("n", "score", "path"))["path"].alias("path")), "host-paths")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, path`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of text are trimmed, their white space becomes single spaces, and they are joined
    by a space in page order.  Null and empty pages and pages without main text give an empty
    text.  Pages whose url names no host, or that lack their host's path, use their own best
    container.  Repeated rows are extracted each.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    extract = lambda page_id, url, page, path: (page_id, url, main_text(page or "", path), path)
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kinds["page_id"]]
    return (
        # one small row for each host goes to the pages, so that no host's pages are brought together
        hosted.join(broadcast_if_bounded(host_paths(hosted)), "host", "left").select("page_id", "url", "html", "path")
        .mapInArrow(
            _per_row(extract, ["page_id", "url", "text", "path"], [id_type, pa.string(), pa.string(), pa.string()]),
            f"page_id {kinds['page_id']}, url string, text string, path string",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path"
    )
