"""Main text of web pages, from templates inferred for each host.

All pages of a host are aligned into one wrapper: a regular expression without
alternatives over their block tags. Where two pages disagree, the differing element
becomes optional, a run of equal elements becomes a repeated group, and differing text
becomes a slot. Wrappers align with each other in the same way, so every batch of pages
gives a small partial wrapper per host, and those are merged; a host with a third of all
pages costs no task more than its share.

A page's article is what its article or main element holds. Where a page has none, the
wrapper finds the article: it says at which places of the template the text varies, and a
text varies unless most pages of the host hold it at the same place. Menus, headers,
footers, sidebars, notices, adverts, forms and comments are left out by their element or by
the words of their class, id and role.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardbook.llm import work

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                   r"""|<[/!?a-zA-Z][^>]*>""", re.DOTALL)
MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that an opening tag of the same group ends.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"}]
OUT_TAGS = set("head nav footer aside form menu dialog button select object canvas audio video "
               "fieldset datalist".split()) | RAW
OUT_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs "
                "comment comments complementary consent contentinfo cookie cookies copyright "
                "discussion disqus footer masthead menu modal nav navbar navigation newsletter "
                "notice notices pager pagination popup promo promotion promoted related replies "
                "reply respond share sharing sidebar signup social sponsor sponsored subscribe "
                "toolbar widget".split())
MAIN_WORDS = set("article content entry main post story".split())
FEW = 3
DEEP = 40  # levels below this count only if their names say what they hold


def _label(tag: str, rest: str) -> str:
    """The element's name, and its class, id and role words that matter."""
    words = {w for m in MARKS.findall(rest) for w in re.split(r"[^a-z0-9]+", "".join(m).lower())}
    marks = sorted(words & (OUT_WORDS | MAIN_WORDS | {"header"}))
    return ".".join([tag, *marks]) if marks else tag


def _path(labels: list[str]) -> tuple[str, ...]:
    """The labels around a text. Far inside, each telling label counts once and others don't."""
    deep = dict.fromkeys(x for x in labels[DEEP:] if _kind(x, False) or _kind(x, True))
    return (*labels[:DEEP], *deep)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text of each block with the labels of the elements around it."""
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    at = 0

    def flush():
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield _path([label for _, label in stack]), found

    while match := TOKEN.search(page, at):
        text.append(page[at:match.start()])
        at = match.end()
        closing, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in RAW:
            if closing:
                continue
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        label = "" if closing else _label(tag, rest)
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        yield from flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        group = next((g for g in SIBLINGS if tag in g), ())
        if stack and stack[-1][0] in group:
            stack.pop()
        if tag not in VOID and not rest.endswith("/"):
            stack.append((tag, label))
    text.append(page[at:])
    yield from flush()


def _brief(text: str) -> str:
    """The text, or the start and a hash of a long one."""
    return text if len(text) <= 80 else f"{text[:60]}... {_number(text) % 2 ** 64:016x}"


def _number(*parts: str) -> int:
    """A 64-bit hash."""
    data = "\0".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


# A wrapper is a list of nodes [label, text, repeated, optional, children]; a text node has
# the label "#", and its text is None where it varies.

def page_wrapper(page: str) -> list:
    """The page as a wrapper that matches only itself, but for repeated elements."""
    root: list = []
    for path, text in blocks(page):
        nodes, around = root, None
        for label in path:
            if not nodes or nodes[-1][0] != label:
                nodes.append([label, None, False, False, []])
            around = nodes[-1]
            nodes = around[4]
        if nodes and nodes[-1][0] == "#":
            (around or nodes[-1])[2] = True  # one more element of the same kind
            if nodes[-1][1] != _brief(text):
                nodes[-1][1] = None
        else:
            nodes.append(["#", _brief(text), False, False, []])
    return root


def align(one: list, other: list) -> list:
    """The wrapper that matches whatever either of the two matches."""
    if one == other:
        return one
    a, b = [n[0] for n in one], [n[0] for n in other]
    merged = []
    for what, i, k, j, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if what == "equal":
            for x, y in zip(one[i:k], other[j:m], strict=True):
                merged.append([x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3],
                               align(x[4], y[4])])
        else:
            for n in one[i:k] + other[j:m]:
                node = [n[0], n[1], n[2], True, n[4]]
                if merged and merged[-1][0] == n[0]:  # a mismatch between equals: one more of them
                    last = merged.pop()
                    node = [n[0], None, True, True, align(last[4], n[4])]
                merged.append(node)
    return merged


def expression(wrapper: list) -> str:
    """The wrapper written as a regular expression."""
    parts = []
    for label, text, repeated, optional, children in wrapper:
        own = (text if text is not None else "#TEXT") if label == "#" else \
            f"<{label}>{expression(children)}</{label.split('.')[0]}>"
        sign = "*" if repeated and optional else "+" if repeated else "?" if optional else ""
        parts.append(f"({own}){sign}" if sign else own)
    return "".join(parts)


def _kind(label: str, inside: bool) -> str:
    tag, *marks = label.split(".")
    if tag in OUT_TAGS or (tag == "header" and not inside):
        return "out"
    if tag not in ("html", "body", "article", "main"):
        main = MAIN_WORDS & set(marks)
        if OUT_WORDS & set(marks) or ("header" in marks and not inside and not main):
            return "out"
        return "main" if main and tag in ("div", "section") else ""
    return "main" if tag in ("article", "main") else ""


def _region(path: tuple[str, ...]) -> str:
    """Where a text stands: ``main`` (an article), ``out`` (left out) or elsewhere (empty)."""
    inside = False
    for label in path:
        kind = _kind(label, inside)
        if kind == "out":
            return kind
        inside = inside or kind == "main"
    return "main" if inside else ""


def varying_places(wrapper: list, fixed: set[int]) -> list[str]:
    """Paths of the template where text varies, outside of articles and of what is left out.

    ``fixed`` has the numbers of the texts that belong to the template.
    """
    found = set()
    ahead: list[tuple[list, tuple[str, ...]]] = [(wrapper, ())]
    while ahead:
        nodes, path = ahead.pop()
        for label, text, _, _, children in nodes:
            if label != "#":
                ahead.append((children, (*path, label)))
            elif not _region(path) and (text is None or _number(_name(path), text) not in fixed):
                found.add(_name(path))
    return sorted(found)


def _name(path: tuple[str, ...]) -> str:
    return "".join(f"/{label}" for label in path)


_HELD = "host string, page long, text long"
_HELD_SCHEMA = pa.schema([("host", pa.string()), ("page", pa.int64()), ("text", pa.int64())])


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of the texts of each page, and a row without text for the page itself."""
    for batch in batches:
        hosts, pages, texts = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            own = sorted({_number(_name(path), _brief(text))
                          for path, text in blocks(page.as_py() or "")})
            hosts += [host] * (len(own) + 1)
            pages += [_number(*map(str, own))] * (len(own) + 1)
            texts += [None, *own]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()),
                                          pa.array(texts, pa.int64())], schema=_HELD_SCHEMA)


def template_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``fixed``, the numbers of the texts that most pages of the host hold.

    Pages with the same texts count once, so an article stored many times stays an article.
    A text on fewer than three pages is never fixed.
    """
    held = pages.select("host", "html").mapInArrow(_held, _HELD).distinct()
    counts = work.written(held.groupBy("host", "text").agg(F.count("*").alias("pages"))
                          .where(F.col("text").isNull() | (F.col("pages") >= FEW)), "texts")
    hosts = counts.where("text is null").select("host", F.col("pages").alias("all_pages"))
    return (counts.where("text is not null").join(hosts, "host").where("2 * pages > all_pages")
            .groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("fixed")))


_PARTIAL = "host string, part int, pages long, wrapper string"
_PARTIAL_SCHEMA = pa.schema([("host", pa.string()), ("part", pa.int32()), ("pages", pa.int64()),
                             ("wrapper", pa.string())])


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a batch of pages."""
    for number, batch in enumerate(batches):
        found: dict[str, tuple[int, list]] = {}
        for host, page in zip(batch.column("host"), batch.column("html"), strict=True):
            own = page_wrapper(page.as_py() or "")
            pages, known = found.get(host.as_py(), (0, own))
            found[host.as_py()] = pages + 1, align(known, own)
        yield pa.RecordBatch.from_pylist(
            [{"host": h, "part": (crc32(json.dumps(w).encode()) + number) % 64, "pages": n,
              "wrapper": json.dumps(w)} for h, (n, w) in found.items()], schema=_PARTIAL_SCHEMA)


def _merge(partials: pa.Table) -> pa.Table:
    rows = partials.to_pylist()
    wrapper = json.loads(rows[0]["wrapper"])
    for text in dict.fromkeys(r["wrapper"] for r in rows[1:]):
        wrapper = align(wrapper, json.loads(text))
    return pa.Table.from_pylist([{"host": rows[0]["host"], "part": 0, "wrapper": json.dumps(wrapper),
                                  "pages": sum(r["pages"] for r in rows)}], schema=_PARTIAL_SCHEMA)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``pages`` and ``wrapper`` (JSON) of every host in ``pages`` (host, html)."""
    partial = pages.select("host", "html").mapInArrow(_partial, _PARTIAL)
    merged = partial.groupBy("host", "part").applyInArrow(_merge, _PARTIAL)
    return merged.groupBy("host").applyInArrow(_merge, _PARTIAL).select("host", "pages", "wrapper")


@F.arrow_udf(StringType())
def _places(wrapper: pa.Array, fixed: pa.Array) -> pa.Array:
    return pa.array([json.dumps([varying_places(json.loads(w.as_py()), set(numbers or ())), numbers or []])
                     for w, numbers in zip(wrapper, fixed.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(StringType())
def _article(page: pa.Array, places: pa.Array) -> pa.Array:
    known: dict[str, list[set]] = {}
    regions: dict[tuple[str, ...], str] = {}
    texts = []
    for p, w in zip(page, places.to_pylist(), strict=True):
        if w not in known:
            known[w] = [set(x) for x in json.loads(w or "[[], []]")]
        elsewhere, fixed = known[w]
        inside, outside = [], []
        for path, text in blocks(p.as_py() or ""):
            if path not in regions:
                regions[path] = _region(path)
            if regions[path] == "main":
                inside.append(text)
            elif _name(path) in elsewhere and _number(_name(path), _brief(text)) not in fixed:
                outside.append(text)
        texts.append("\n".join(inside or outside))
    return pa.array(texts, pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of each page.

    Character references are decoded, white space inside a block is one space, and blocks
    are joined by a line end. A null or empty page has an empty text. Pages without a valid
    address form one host. ``pages`` needs ``page_id``, ``url`` and ``html``; other columns
    are ignored. An empty table gives an empty result.
    """
    named = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    places = work.written(infer_wrappers(named).join(template_texts(named), "host", "left").select(
        "host", _places("wrapper", "fixed").alias("places")), "wrappers")
    return named.join(places, "host", "left").select(
        "page_id", "url", _article("html", "places").alias("text"))
