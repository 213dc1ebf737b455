"""Parse an HTML page into a tree of blocks, with a content hash for every subtree."""

import re
from collections import Counter
from html.parser import HTMLParser

import xxhash

# Block-level elements, void elements (no end tag), elements with no readable text, and boilerplate around an article.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that mark an element as boilerplate. HEADER_WORDS apply only outside the main content.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe
    """.split())
HEADER_WORDS = frozenset("header masthead topbar".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Subtree:
    """A block-level element, or a text node if ``text`` is set. ``size`` is the subtree's character count."""

    tag, label, text = "", "", ""
    digest = size = link_size = blocks = 0
    is_silent = is_furniture = is_main = in_main = has_title = False

    def __init__(self, parent: "Subtree | None"):
        self.parent = parent
        self.children: list[Subtree] = []


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Subtree(None)
        self.subtrees = [self.current]
        self.open_tags = Counter()
        self.run: list[str] = []
        self.unlinked_size = 0
        self.in_link = False
        self.has_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_run()
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.end_element()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent, attributes = self.current, dict(attrs)
        label = (
            " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            if attrs
            else ""
        )
        words = (
            set(map(str.lower, _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", label))))
            if label
            else ()
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            words
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        skip_text = (
            parent.is_silent
            or tag in NON_TEXT_TAGS
            or is_hidden
            or (is_boilerplate and tag in ("span", "ins"))
        )
        if tag == "html" or not (skip_text or tag in BLOCK_TAGS):
            self.in_link |= tag == "a"
            return

        element = self.current = Subtree(parent)
        element.tag, element.label, element.is_silent = (
            tag,
            label,
            skip_text and tag != "body",
        )
        element.is_main = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        element.in_main = element.is_main or parent.in_main
        is_header = not element.in_main and (
            tag == "header" or not HEADER_WORDS.isdisjoint(words)
        )
        element.is_furniture = (is_boilerplate or is_header) and tag not in (
            "body",
            "main",
        )
        self.open_tags[tag] += 1
        self.subtrees.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            self.end_element()

    def handle_data(self, data: str) -> None:
        if not self.current.is_silent:
            self.run.append(data)
            self.has_link |= self.in_link
            self.unlinked_size += 0 if self.in_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The standard parser raises an error on most such sections."""
        return self.parse_bogus_comment(i)

    def end_run(self) -> None:
        if self.current.is_silent or not self.run:
            return
        if text := " ".join("".join(self.run).split()):
            leaf = Subtree(self.current)
            leaf.text, leaf.size, leaf.blocks = text, len(text), 1
            leaf.link_size = self.has_link * max(len(text) - self.unlinked_size, 0)
            leaf.digest, leaf.has_title = (
                _digest(f"{self.current.tag} {text}"),
                self.current.tag == "h1",
            )
            self.current.children.append(leaf)
            self.subtrees.append(leaf)
            self.in_link = False
        self.run, self.unlinked_size, self.has_link = [], 0, False

    def end_element(self) -> None:
        self.end_run()
        element = self.current
        children = self.current.children
        for child in children:
            element.size += child.size
            element.blocks += child.blocks
            element.has_title |= child.has_title
        if children and element.parent:
            # A single-child wrapper reuses its child's hash to reduce the number of distinct hashes.
            digests = [child.digest for child in children]
            element.digest = (
                digests[0] if len(digests) == 1 else _digest(f"{element.tag} {digests}")
            )
            element.parent.children.append(element)
        self.open_tags[element.tag] -= 1
        self.current = element.parent


def parse_outline(html: str) -> list[Subtree]:
    """Return the root and all subtrees with readable text, in document order. Malformed HTML is parsed best-effort.

    Hashes cover tags and text, with character references decoded and whitespace collapsed. They exclude
    attributes, which often differ between pages that share a template.
    """
    parser = _OutlineParser()
    # Truncate at an unterminated tag, which spans the rest of the page and would take quadratic time to parse.
    unterminated_tag = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    parser.feed(html[: unterminated_tag.start()] if unterminated_tag else html)
    if not parser.rawdata.startswith("<!--"):
        parser.close()
    while parser.current:
        parser.end_element()
    return [
        subtree for subtree in parser.subtrees if subtree.size or not subtree.parent
    ]


def _digest(content: str) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1
