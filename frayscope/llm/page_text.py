"""Main text of web pages, with the template of each host deduced from its pages.

A page is read as tokens: containers, and blocks of text with the containers
around them. Tokens of a host that occur on exactly the same pages form a class.
Classes whose tokens keep their order are nested into one another, the most
frequent first, and make up the host's template; what lies between their tokens
are the slots that each page fills. The main text is the article if it holds
most of the text in the slots, and all slots otherwise. Template text between
the slots of one container, such as the headings of a recipe, belongs to them.

Containers that state their purpose (menus, forms, adverts, reader comments,
...) are left out on every page, also on hosts with too few pages for a
template.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage

#: Different pages of a host, and the share of them, that a class needs at least.
MIN_PAGES, MIN_SHARE = 20, 0.05
#: Fewer tokens may share their pages by chance.
MIN_TOKENS = 3
#: A class on so many of a host's pages is template also where it holds most of a page's text.
FRAME_SHARE = 0.8
#: Template tokens up to which the templates are sent to every task (8 bytes each).
SMALL_TOKENS = 2_000_000
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
LEFT_OUT = set("head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
#: What an element's class, id or role names if it holds none either.
PURPOSES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent notice notices popup modal overlay "
    "newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus respond share sharing social related".split()
)
HEADERS = {"header", "masthead"}
#: Last words of a name that say nothing about the purpose, as in "comment-list".
SHAPES = set(
    "area articles bar block body box button buttons column container content form group icons image inner item items left links list main message "
    "outer panel posts right row section signup slot text this title tools top unit widget wrap wrapper".split()
)
#: First words of names that tell how an element looks, as in "no-sidebar".
STATES = {"has", "hide", "is", "no", "with", "without"}
SPACE = re.compile(r"\s+")
#: Elements whose content is no markup, comments (up to the end where unclosed) and other declarations.
UNREAD = re.compile(r"<(script|style|title|textarea)\b[^>]*>.*?</\1\s*>|<!--(?:-?>|.*?(?:--!?>|\Z))|<!(?!doctype)[^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)


class Token(NamedTuple):
    """A container (no text) or a block of text; ``inside`` numbers the containers around it."""

    key: int
    text: str
    article: bool
    inside: tuple[int, ...]


@lru_cache(100_000)
def purposes(names: str) -> frozenset[str]:
    """What the names in a class, id or role stand for: "site-footer" for a footer, "share-price" for a price."""
    found = set()
    for name in names.split():
        words = [w.lower() for w in re.findall("[A-Z]?[a-z]{2,}|[A-Z]{2,}", name)]
        while len(words) > 1 and words[-1] in SHAPES:
            words.pop()
        if words and words[0] not in STATES:
            found.add(words[-1])
    return frozenset(found)


class _Container(NamedTuple):
    tag: str
    path: str
    out: bool
    article: bool
    inside: tuple[int, ...]


class _Tokens(HTMLParser):
    """Tokens of one page outside left-out containers."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Container("", "", False, False, (0,))]
        self.opened = self.code = 0
        self.parts: list[str] = []
        self.tokens: list[Token] = []

    def add(self, text: str) -> None:
        at = self.open[-1]
        if not at.out:
            self.tokens.append(Token(xxhash.xxh64_intdigest(f"{at.path}\n{text}".encode("utf-8", "replace")) - 2**63, text, at.article, at.inside))

    def end_block(self) -> None:
        if self.parts:
            text = SPACE.sub(" ", "".join(self.parts)).strip()
            self.parts.clear()
            if text:
                self.add(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        stated = purposes(names) if names else frozenset()
        # Highlighted code marks its comments and names like this too.
        purpose = bool(stated & PURPOSES) and not self.code
        self.code += tag in ("code", "pre")
        if tag in VOID or tag in INLINE and not purpose:
            if tag not in INLINE:
                self.end_block()
            return
        self.end_block()
        if (tag == "p" or re.fullmatch("h[1-6]", tag)) and not purpose:  # closed by whatever comes next
            return
        around = self.open[-1]
        out = around.out or tag in LEFT_OUT or purpose and tag not in ("html", "body", "article", "main")
        out = out or not around.article and (tag == "header" or bool(stated & HEADERS))
        self.opened += 1
        path = f"{around.path}/{tag}.{'.'.join(sorted(stated))}"
        self.open.append(_Container(tag, path, out, around.article or tag in ("article", "main") or "main" in names.lower().split(), (*around.inside, self.opened)))
        self.add("")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("code", "pre"):
            self.code = max(self.code - 1, 0)
        at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag), None)
        if at is None and tag in INLINE:
            return
        self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_tokens(html: str | None) -> list[Token]:
    """Containers and text blocks of a page in order, without left-out containers."""
    parser = _Tokens()
    parser.feed(UNREAD.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.tokens


def template_places(tokens: list[Token], classes: list[tuple[bool, list[int]]]) -> set[int]:
    """Places of a page's tokens that belong to its host's template.

    ``classes`` hold whether they are on most pages, and their tokens in order;
    the most frequent class comes first. A class counts if its tokens stand in
    this order, all in one slot of the classes before it. One that holds most of
    the text left is a copied article, unless it is on most pages.
    """
    counts = Counter(t.key for t in tokens)
    at = {t.key: k for k, t in enumerate(tokens) if counts[t.key] == 1}
    left = sum(len(t.text) for t in tokens)
    nested: list[int] = []
    for frame, keys in classes:
        places = [at.get(key, -1) for key in keys]
        if places[0] < 0 or any(a >= b for a, b in zip(places, places[1:], strict=False)):
            continue
        size = sum(len(tokens[k].text) for k in places)
        if bisect(nested, places[0]) == bisect(nested, places[-1]) and (frame or 2 * size <= left):
            nested = sorted(nested + places)
            left -= size
    return set(nested)


def main_text(html: str | None, classes: list[tuple[bool, list[int]]]) -> str:
    """The article of a page, or the slots of its template if they hold more text elsewhere."""
    tokens = page_tokens(html)
    template = template_places(tokens, classes)
    slots = [k for k, t in enumerate(tokens) if t.text and k not in template]
    total = sum(len(tokens[k].text) for k in slots)
    article = [k for k, t in enumerate(tokens) if t.text and t.article]
    if article and 2 * sum(len(tokens[k].text) for k in article) >= total:
        return "\n".join(tokens[k].text for k in article)
    held: Counter[int] = Counter()
    for k in slots:
        for container in tokens[k].inside:
            held[container] += len(tokens[k].text)
    # Containers with over half of the text lie in one another; the last is the innermost.
    inner = max((c for c, n in held.items() if 2 * n > total), default=0)
    own = [k for k in slots if inner in tokens[k].inside]
    between = [k for k in range(own[0], own[-1]) if tokens[k].text and inner in tokens[k].inside] if own else []
    return "\n".join(tokens[k].text for k in sorted({*slots, *between}))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and its ``classes`` (see ``template_places``), from ``host, html``.

    Pages with the same tokens are copies and count once. A host has at most
    1 / ``MIN_SHARE`` times the tokens of a page in its classes.
    """

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                keys = [t.key for t in page_tokens(html)]
                content = xxhash.xxh64_intdigest(",".join(map(str, keys))) - 2**63
                counts = Counter(keys)
                # The row with a count of 0 stands for the page itself.
                rows += [(host, content, 0, 0, -1), *((host, content, key, counts[key], at) for at, key in enumerate(counts))]
            yield pd.DataFrame(rows, columns=["host", "content", "key", "n", "at"])

    found = pages.where("host <> ''").select("host", "html").mapInPandas(occurrences, "host string, content long, key long, n long, at long")
    # The vector of a token's pages, as one number that does not depend on their order.
    spread = found.distinct().groupBy("host", "key").agg(
        F.bit_xor(F.xxhash64("content")).alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"), F.avg("at").alias("at")
    )
    spread = cut_lineage(spread.where((F.col("pages") >= MIN_PAGES) & (F.col("most") <= 1)))
    sizes = spread.where("most = 0").select("host", F.col("pages").alias("all_pages"))
    tokens = spread.where("most = 1").join(sizes, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    classes = tokens.groupBy("host", "vector", "pages", "all_pages").agg(F.sort_array(F.collect_list(F.struct("at", "key"))).alias("members"))
    classes = classes.where(F.size("members") >= MIN_TOKENS).select(
        "host", F.struct(-F.col("pages"), "vector", (F.col("pages") >= FRAME_SHARE * F.col("all_pages")).alias("frame"), F.col("members.key").alias("keys")).alias("class")
    )
    listed = F.transform(F.sort_array(F.collect_list("class")), lambda c: F.struct(c["frame"].alias("frame"), c["keys"].alias("keys")))
    return classes.groupBy("host").agg(listed.alias("classes"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; empty where there is none.

    White space inside a block becomes one space, and blocks are joined by line
    breaks in page order. Null pages are empty; repeated rows stay; a page
    whose url has no host is read without a template; broken markup is read as
    far as it goes.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    templates = cut_lineage(host_templates(hosted))
    n_tokens = templates.agg(F.sum(F.aggregate("classes", F.lit(0), lambda n, c: n + F.size(c["keys"])))).first()[0] or 0
    templates = F.broadcast(templates) if n_tokens <= SMALL_TOKENS else templates

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            classes = [[] if found is None else [(c["frame"], list(c["keys"])) for c in found] for found in batch["classes"]]
            yield batch[["page_id", "url"]].assign(text=[main_text(h, c) for h, c in zip(batch["html"], classes, strict=True)])

    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "classes").mapInPandas(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    )
