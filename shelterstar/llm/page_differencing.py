"""Main text of web pages by differencing each page with its nearest neighbours.

Pages are ordered by host and URL path, so a page's neighbours are the pages of its host whose paths are nearest. The
text lines of a page (one per block element) are aligned with those of the next page before and after it that reads
differently, by longest common subsequence, and the shared lines are deleted: menus, notices and footers repeat from page to page, the
article does not.

Two checks follow the alignment. Lines inside the page's ``article`` or ``main`` element stay even where a neighbour repeats them. Lines in elements
that are furniture by their tag, role or class (menus, footers, adverts,
forms, reader comments, ...) go even where no neighbour repeats them. An ``article`` or ``main`` element inside a form, or inside a wrapper that only
its class makes furniture, is wanted all the same, unless it is a comment or an advert. A page that is alone on its host has nothing to be
aligned with; of such a page the ``article`` or ``main`` element is the main text, if it has one.

Pages are dealt to tasks by ranges of host and path, so a large host is spread over many tasks. The ranges come from a first pass over the pages'
addresses. The nearest page with other HTML on either side of a range is sent there too, so pages at the edge have both neighbours.

Defined results: null and empty pages, and pages without text, give an empty text; a null or malformed URL counts as an empty
host; copies of a page are compared with the nearest page that differs and get equal texts; pages of any length are read whole; an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.batches import arrow_schema, map_rows, pieces, record_batch
from shelterstar.llm.url_language_model import host_of, path_of

# WRAPPER is furniture in which an article can start.
ARTICLE, FURNITURE, OTHER, WRAPPER = 0, 1, 2, 3
HIDDEN_TAGS = frozenset("head script style noscript template iframe svg select button textarea object canvas dialog".split())
FURNITURE_TAGS = frozenset("nav footer aside form".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu".split())
FURNITURE_CLASS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|masthead|cookies?|consent"
    r"|notices?|popup|modal|comments?|replies|disqus|share|sharing|social|related|newsletter|subscribe|signup)(?=$|[\s_-])",
    re.IGNORECASE,
)
# What else the name of a piece of furniture may hold: "site-footer" is one, "has-sidebar" and "post-with-comments" are not.
QUALIFIER = re.compile(
    r"site|page|main|top|bottom|left|right|header|primary|secondary|mobile|global|user|reader|social|cookies?|list|items?|links?|buttons?|icons?|area|section"
    r"|wrap|wrapper|container|box|bar|block|widget|slot|unit|form|body|text|content|thread|posts?|articles?|stories|\d+"
)
COMMENT_OR_ADVERT = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|disqus|related")
REGION_TAGS = FURNITURE_TAGS | HIDDEN_TAGS | frozenset("article main header section div ul ol table details".split())
BLOCK_TAGS = REGION_TAGS | frozenset(
    "body p h1 h2 h3 h4 h5 h6 li dl dt dd pre blockquote figure figcaption address hr tr td th caption thead tbody tfoot title summary option fieldset legend".split()
)
# Cells of the alignment table (lines times lines) that are kept for tracing back; larger tables are halved first.
TRACED_CELLS = 1 << 28
# What pages are put in order by; pages of one address and id are told apart by their HTML.
KEY = "host string, path string, link string, number long, mark long"
KEY_NAMES = [column.split()[0] for column in KEY.split(", ")]


def _furniture(tag: str, attrs: dict[str, str | None]) -> int | None:
    """``FURNITURE`` or ``WRAPPER`` if the element is furniture by its own tag, role, class or id."""
    role = attrs.get("role")
    if (tag in FURNITURE_TAGS and tag != "form") or (role in FURNITURE_ROLES and role != "form"):
        return FURNITURE
    found = WRAPPER if "form" in (tag, role) else None
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    if FURNITURE_CLASS.search(names):
        for name in names.lower().split():
            parts = [part for part in re.split("[-_]+", name) if part]
            kinds = [part for part in parts if FURNITURE_CLASS.fullmatch(part)]
            if kinds and all(part in kinds or QUALIFIER.fullmatch(part) for part in parts):
                if any(COMMENT_OR_ADVERT.fullmatch(part) for part in kinds):
                    return FURNITURE
                found = WRAPPER
    return found


class PageLines(HTMLParser):
    """Collects ``lines``: the text of each block with the region it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self.regions: list[tuple[str, int | None]] = []
        self.region: int | None = OTHER
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag in REGION_TAGS:
                self.regions.append((tag, self.region))
                self.region = self._region_of(tag, dict(attrs))
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag in REGION_TAGS and any(tag == t for t, _ in self.regions):
                while True:
                    opened, self.region = self.regions.pop()
                    if opened == tag:
                        break

    def handle_data(self, data):
        if self.region is not None:
            self.parts.append(data)

    def _region_of(self, tag: str, attrs: dict[str, str | None]) -> int | None:
        if self.region is None or tag in HIDDEN_TAGS:
            return None
        own = _furniture(tag, attrs)
        if FURNITURE in (self.region, own):
            return FURNITURE
        if tag in ("article", "main"):
            return ARTICLE
        if tag == "header" and self.region != ARTICLE:
            return FURNITURE
        return own or self.region

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.region, text))
        self.parts.clear()

    def close(self):
        super().close()
        self._end_line()


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """``(region, text)`` of every non-empty text block of the page, in page order."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of one longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return []
    if len(a) * len(b) > TRACED_CELLS and len(b) > 1:
        half = len(b) // 2
        before, after = _row_lengths(a, b[:half]), _row_lengths(a[::-1], b[half:][::-1])[::-1]
        cut = max(range(len(a) + 1), key=lambda i: before[i] + after[i])
        return common_lines(a[:cut], b[:half]) + [cut + i for i in common_lines(a[cut:], b[half:])]
    rows = _bit_rows(a, b)
    length = lambda i, j: i - (rows[j] & ((1 << i) - 1)).bit_count()
    found, i, j = [], len(a), len(b)
    while i and j:
        here = length(i, j)
        if here == length(i - 1, j):
            i -= 1
        elif here == length(i, j - 1):
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def _bit_rows(a: list[str], b: list[str], last_only: bool = False) -> list[int]:
    """One integer per row of the alignment table; bit ``i`` is unset where the common length grows at ``a[i]``."""
    where: dict[str, int] = {}
    for i, line in enumerate(a):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, rows = full, [full]
    for line in b:
        match = row & where.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows = [row] if last_only else [*rows, row] if len(rows) < 2 else (rows.append(row) or rows)
    return rows


def _row_lengths(a: list[str], b: list[str]) -> list[int]:
    row, lengths = _bit_rows(a, b, last_only=True)[-1], [0]
    for i, bit in enumerate(reversed(f"{row:0{len(a)}b}")):
        lengths.append(lengths[i] + (bit == "0"))
    return lengths


def main_text(regions: list[int], lines: list[str], neighbours: list[list[str]]) -> str:
    """The page's lines without those that it shares with a neighbour, after the checks by element."""
    shared = {i for other in neighbours for i in common_lines(lines, other)}
    unshared = neighbours or ARTICLE not in regions
    kept = [line for i, (region, line) in enumerate(zip(regions, lines)) if region == ARTICLE or (unshared and region == OTHER and i not in shared)]
    return "\n".join(kept)


class Ranges:
    """Ranges of pages in order, from the pages' ``KEY`` columns; ``wanted_by`` names the ranges that need a page of another one."""

    def __init__(self, keys: DataFrame, ranges: int):
        schema = f"range int, tail boolean, {KEY}"
        fields = arrow_schema(schema)

        def edges(batches):
            """The two outermost runs of equal HTML at each end of a range, by their outermost page."""
            heads, tails = [], []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if tails and (tails[-1][0], tails[-1][-1]) == (row[0], row[-1]):
                        tails[-1] = row
                        continue
                    tails = [*tails[-1:], row]
                    heads = heads if len(heads) == 2 else [*heads, row]
            number = TaskContext.get().partitionId()
            found = [(number, tail, *row) for tail, rows in ((False, heads), (True, tails)) for row in rows]
            yield record_batch(dict(zip(fields.names, zip(*found) if found else [()] * len(fields))), fields)

        in_order = keys.repartitionByRange(ranges, *keys.columns).sortWithinPartitions(*keys.columns)
        found: dict[int, tuple[list, list]] = {}
        for number, tail, *key in in_order.mapInArrow(edges, schema).collect():  # at most four rows a range
            found.setdefault(number, ([], []))[tail].append(tuple(key))
        edges_of = [found[number] for number in sorted(found)]
        self.starts = [heads[0] for heads, _ in edges_of[1:]]
        self.wanted_by: dict[tuple, list[int]] = {}
        for number, (heads, tails) in enumerate(edges_of):
            before = (key for _, rows in reversed(edges_of[:number]) for key in reversed(rows))
            after = (key for rows, _ in edges_of[number + 1 :] for key in rows)
            for edge, others in ((heads[0], before), (tails[-1], after)):
                nearest = next((key for key in others if key[0] != edge[0] or key[-1] != edge[-1]), None)
                if nearest and nearest[0] == edge[0]:
                    self.wanted_by.setdefault(nearest, []).append(number)

    def places(self, key: Column) -> Column:
        """The ranges that a page goes to, each with whether the page is its own."""
        literal = lambda values: F.struct(*(F.lit(v).alias(name) for name, v in zip(KEY_NAMES, values)))
        own = F.size(F.filter(F.array(*map(literal, self.starts)), lambda start: start <= key)) if self.starts else F.lit(0)
        places = F.array(F.struct(own.alias("range"), F.lit(True).alias("own")))
        if not self.wanted_by:
            return places
        wanted = [F.struct(literal(k).alias("key"), F.lit(n).alias("range")) for k, numbers in self.wanted_by.items() for n in numbers]
        lent = F.filter(F.array(*wanted), lambda w: w["key"] == key)
        return F.concat(places, F.transform(lent, lambda w: F.struct(w["range"].alias("range"), F.lit(False).alias("own"))))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", ranges: int | None = None) -> DataFrame:
    """``(id, url, text)`` per row; pages are dealt to ``ranges`` tasks (the session's shuffle partitions when not given)."""

    def parse(piece: pa.RecordBatch) -> dict[str, list]:
        found = [page_lines(h) for h in piece.column("html").to_pylist()]
        columns = {name: piece.column(name) for name in ("id", "url", "places", *KEY_NAMES)}
        return columns | {"regions": [[r for r, _ in lines] for lines in found], "lines": [[t for _, t in lines] for lines in found]}

    url, page_id = F.col(url_col), F.col(id_col).cast("long")
    # a missing address or id sorts first
    key = [host_of(url), path_of(url), F.coalesce(url, F.lit("")), F.coalesce(page_id, F.lit(-(1 << 63))), F.xxhash64(html_col)]
    key = [column.alias(name) for name, column in zip(KEY_NAMES, key)]
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = Ranges(pages.select(*key), ranges)
    rows = pages.select(page_id.alias("id"), url.alias("url"), F.col(html_col).alias("html"), *key)
    rows = rows.withColumn("places", dealt.places(F.struct(*KEY_NAMES)))
    parsed = map_rows(rows, f"id long, url string, {KEY}, places array<struct<range: int, own: boolean>>, regions array<int>, lines array<string>", parse)
    placed = parsed.select(F.inline("places"), "id", "url", "regions", "lines", *KEY_NAMES)
    near = placed.repartitionById(ranges, "range").sortWithinPartitions("range", *KEY_NAMES)
    schema = arrow_schema("id long, url string, text string")

    def difference(batches):
        before, here = None, None  # (host, regions, lines, [(id, url), ...]) of the last two pages that read differently
        for piece in pieces(batch.select(["own", "id", "url", "host", "regions", "lines"]) for batch in batches):
            done: list[tuple] = []
            for own, doc_id, link, host, regions, lines in zip(*(c.to_pylist() for c in piece.columns)):
                copies = [(doc_id, link)] if own else []
                if here and here[:3] == (host, regions, lines):
                    here[3].extend(copies)
                    continue
                done += _finished(before, here, (host, regions, lines))
                before, here = here, (host, regions, lines, copies)
            yield record_batch(dict(zip(schema.names, zip(*done) if done else [()] * 3)), schema)
        done = _finished(before, here, None)
        yield record_batch(dict(zip(schema.names, zip(*done) if done else [()] * 3)), schema)

    return near.mapInArrow(difference, "id long, url string, text string")


def _finished(before, here, after) -> list[tuple]:
    if here is None or not here[3]:
        return []
    host, regions, lines, copies = here
    text = main_text(regions, lines, [page[2] for page in (before, after) if page and page[0] == host])
    return [(doc_id, url, text) for doc_id, url in copies]
