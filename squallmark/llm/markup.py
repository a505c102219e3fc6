"""Strip HTML markup from a web page, producing one line of text per block."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements whose content is raw text and is never rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# Matches a comment, raw text element, tag or declaration. Unterminated tokens run to end of input.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate numeric character references. Eight digits already exceed the maximum code
# point, and Python rejects integer strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
# Maps each tag to the start tags that implicitly close it.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# Boilerplate is detected by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus foot
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo promoted promotion recommended related replies reply respond responses share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class or id with one of these prefixes describes the element's state or topic, not its type.
_QUALIFIER_WORDS = {"has", "no", "with", "without", "tag", "category"}
# An element named for a region plus a wrapper or state, e.g. "nav-closed", may wrap the whole page.
_REGION_WORDS = {
    "header",
    "menu",
    "nav",
    "navbar",
    "navigation",
    "side",
    "sidebar",
    "widget",
}
_WRAPPER_WORDS = set(
    "closed collapsed container expanded layout open page widget wrap wrapper".split()
)
# A header with one of these words in its class or id contains the article headline.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Minimum prose length that counts as an article. Anything shorter is treated as fine print.
_ARTICLE_CHARS = 200


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element, with the properties needed for main text extraction."""

    tag: str
    # The tag and sorted classes, shared by elements with the same styling.
    style: str = ""
    parent: "Element | None" = None
    # Whether this is a layout container rather than a text-level element.
    is_container: bool = True
    # The nearest ancestor container, and the number of ancestor containers.
    container: "Element | None" = None
    depth: int = 0
    furniture: bool = False
    # Forms and class/id matches are only suspected boilerplate, as they may wrap the whole page.
    suspected: bool = False
    # Whether all of its boilerplate signals are also common on page wrappers.
    may_wrap: bool = False
    # Whether it is within a main or article element, and the enclosing article.
    in_content: bool = False
    article: "Element | None" = None
    # Containers only: the line count, and the outermost container with exactly the same lines.
    lines: int = 0
    outermost: "Element | None" = None


@dataclass(slots=True)
class Line:
    """The text of a block, with its link statistics and enclosing container."""

    text: str
    link_chars: int
    links: int
    container: Element
    heading: str | None
    in_paragraph: bool


class _TextFragment(NamedTuple):
    """The text between two tags."""

    text: str
    element: Element
    in_link: bool
    heading: str | None
    in_paragraph: bool

    def is_prose(self) -> bool:
        """Return whether the fragment is neither link text nor form text."""
        container = (
            self.element if self.element.is_container else self.element.container
        )
        return not (
            self.in_link or self.element.tag == "label" or container.tag == "form"
        )


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, without markup, scripts, styles or known boilerplate.

    Malformed HTML is tolerated: an end tag closes any open descendants, and an unmatched end tag
    is ignored. Runtime is linear in the length of the page.
    """
    parser, position = _BlockParser(), 0
    for token in _TOKEN.finditer(page):
        parser.add_text(page[position : token.start()])
        position = token.end()
        if token["closing"]:
            parser.close(token["tag"].lower())
        elif token["tag"]:
            parser.open(token["tag"].lower(), token["attributes"])
    parser.add_text(page[position:])
    return parser.lines()


@dataclass
class _BlockParser:
    """Tracks open elements and collects the text fragments of each block."""

    stack: list[Element] = field(default_factory=lambda: [Element("")])
    elements: list[Element] = field(default_factory=list)
    open_tags: Counter = field(default_factory=Counter)
    blocks: list[list[_TextFragment]] = field(default_factory=lambda: [[]])

    def add_text(self, text: str) -> None:
        if text:
            heading = min(
                (tag for tag in _HEADING_TAGS if self.open_tags[tag]), default=None
            )
            decoded = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
            in_link = self.open_tags["a"] > 0
            in_paragraph = self.open_tags["p"] > 0
            self.blocks[-1].append(
                _TextFragment(decoded, self.stack[-1], in_link, heading, in_paragraph)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._pop_through("p")
        while tag in _CLOSED_BY.get(self.stack[-1].tag, ()):
            self._pop_through(self.stack[-1].tag)
        if tag == "a":
            self._pop_through("a")
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        # Classes and ids reflect the topic on headings and the syntax in code, so ignore them.
        ignore_class_and_id = (
            tag in _HEADING_TAGS or tag in ("html", "body") or self.open_tags["pre"] > 0
        )
        element = _create_element(tag, attributes, self.stack[-1], ignore_class_and_id)
        self.stack.append(element)
        self.elements.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._pop_through(tag)

    def lines(self) -> list[Line]:
        boilerplate = self._furniture()
        lines = []
        for block in self.blocks:
            fragments = [
                fragment for fragment in block if fragment.element not in boilerplate
            ]
            if text := " ".join(
                "".join(fragment.text for fragment in fragments).split()
            ):
                links = [
                    fragment.text.strip() for fragment in fragments if fragment.in_link
                ]
                _, element, _, heading, in_paragraph = fragments[0]
                container = element if element.is_container else element.container
                link_chars = sum(map(len, links))
                lines.append(
                    Line(text, link_chars, len(links), container, heading, in_paragraph)
                )
                container.lines += 1
        self._add_up_lines()
        return lines

    def _add_up_lines(self) -> None:
        root = self.stack[0]
        containers = [elem for elem in self.elements if elem.is_container]
        for element in reversed(containers):
            element.container.lines += element.lines
        root.outermost = root
        for element in containers:
            is_wrapped = element.container.lines == element.lines
            element.outermost = element.container.outermost if is_wrapped else element

    def _furniture(self) -> set[Element]:
        """Return the boilerplate elements, sparing possible wrappers if the article needs them."""
        wrappers = self._around_main_part()

        def is_flagged(element: Element) -> bool:
            return element.furniture or element.suspected and element not in wrappers

        flagged = self._with_children(is_flagged)
        has_headline = any(
            elem.tag == "h1" and elem not in flagged for elem in self.elements
        )
        if has_headline or self._leaves_article(flagged):
            return flagged
        confirmed = self._with_children(
            lambda element: is_flagged(element) and not element.may_wrap
        )
        return confirmed if self._leaves_article(confirmed) else flagged

    def _with_children(self, predicate: Callable[[Element], bool]) -> set[Element]:
        selected = set()
        for element in self.elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected

    def _leaves_article(self, dropped: set[Element]) -> bool:
        """Return whether main/article content or enough prose remains outside ``dropped``."""
        if any(elem.in_content and elem not in dropped for elem in self.elements):
            return True
        remaining = (
            frag
            for block in self.blocks
            for frag in block
            if frag.element not in dropped
        )
        return (
            sum(len(frag.text.strip()) for frag in remaining if frag.is_prose())
            >= _ARTICLE_CHARS
        )

    def _around_main_part(self) -> set[Element]:
        """Return the elements that wrap the main element or headline, so are not boilerplate."""
        wrappers = set()
        for element in reversed(self.elements):
            is_headline = element.tag == "h1" and element.container.tag != "header"
            if element.furniture:
                continue
            if (
                element in wrappers
                or element.tag == "main"
                or is_headline
                and element.in_content
            ):
                wrappers.update([element, element.parent])
            elif is_headline and not element.container.suspected:
                wrappers.add(element.parent)
        return wrappers

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _pop_through(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            self.open_tags[self.stack.pop().tag] -= 1


def _create_element(
    tag: str, attribute_text: str, parent: Element, ignore_class_and_id: bool
) -> Element:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(values) for name, *values in matches}
    role = attributes.get("role", "").lower()
    words = set()
    if not ignore_class_and_id:
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            parts = [part.lower() for part in _NAME_PART.findall(name)]
            if _QUALIFIER_WORDS.isdisjoint(parts[:-1]):
                words.update(parts)

    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    # A header inside an article contains the article's headline rather than the site's.
    in_article = parent.in_content or not words.isdisjoint(_ARTICLE_WORDS)
    signals = words & _BOILERPLATE_WORDS
    if (tag == "header" or "header" in words) and not in_article:
        signals.add("header")
    is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden
    is_content = not {tag, role}.isdisjoint(["article", "main"])
    container = parent if parent.is_container else parent.container
    element = Element(
        tag,
        style=" ".join([tag, *sorted(attributes.get("class", "").split())]),
        parent=parent,
        is_container=tag in _CONTAINER_TAGS or is_content,
        container=container,
        depth=container.depth + 1,
        furniture=is_boilerplate,
        suspected=tag == "form" or bool(signals),
        may_wrap=not is_boilerplate
        and signals <= (_REGION_WORDS if words & _WRAPPER_WORDS else set()),
        in_content=is_content or parent.in_content,
    )
    element.article = element if "article" in (tag, role) else parent.article
    return element
