"""Tokenize HTML into a sequence of tags and text nodes, each annotated with its structural context."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tag names, grouped by how the tokenizer handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_DISCUSSION_HINTS = frozenset(
    "comment comments commentlist disqus discussion replies reply responses".split()
)
_BOILERPLATE_HINTS = _DISCUSSION_HINTS | frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
_CONTENT_NAMES = re.compile(
    r"main|(?:(?:article|entry|post|story|main)[-_]{0,2}(?:body|content|text))|article|story"
)
_BODY_NAMES = re.compile(
    r"(?:article|entry|post|story|main)[-_]{0,2}(?:body|content|text)", re.IGNORECASE
)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HINT_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PLAIN, _MAIN, _ARTICLE, _ASIDE, _EXCLUDED = range(5)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with context derived from its position in the DOM tree."""

    name: str
    parent: "Element | None"
    role: int = _PLAIN
    block: "Element | None" = None
    """The nearest block element enclosing this element's content, which may be the element itself."""
    in_link: bool = False
    in_code: bool = False
    words: int = 0
    holds_headline: bool = False
    holds_content: bool = False
    is_furniture: bool = False
    """Whether it is, or is inside, boilerplate: a menu, header, footer, sidebar, notice, ad, form, script or comment."""
    in_article: bool = False
    """Whether it is, or is inside, the element that the markup identifies as the main content."""
    names_body: bool = False
    is_part: bool = False
    """Whether it is one of several sibling blocks that make up the main content, or is between two of them."""


Token = tuple[Element, str | None]
"""Either (containing element, text) for a text node, or (element, None) for a start or end tag."""


def tokenize(html: str) -> tuple[list[Token], bool]:
    """Parse possibly malformed HTML, returning its tokens and whether the markup identifies a main content element."""
    parser = _PageParser()
    # Older versions of Python's parser fail on malformed marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!_["))
    # If the page is truncated mid-tag, close() would emit the partial tag as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    return parser.tokens, _mark_content_regions(parser.elements)


def count_words(text: str) -> int:
    """Count the words in `text`, estimating one word per eight characters for scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 8)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("body", None)
        self._current.block = self._current
        self._open = Counter()
        self.elements, self.tokens = [self._current], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            if self._current.block.name == "p":
                self._close("p")
            if self._current.block.name in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.block.name)
        parent = self._current
        element = Element(
            tag, parent, _classify_element(tag, dict(attrs), parent.in_code)
        )
        element.names_body = element.role == _MAIN and any(
            _BODY_NAMES.search(value or "") for _, value in attrs
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.in_link, element.in_code = (
            parent.in_link or tag == "a",
            parent.in_code or tag in ("pre", "code"),
        )
        self.elements.append(element)
        self.tokens.append((element, None))
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self._current.words += count_words(data)
        self.tokens.append((self._current, data))

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._current.name
            self._open[closed_tag] -= 1
            self.tokens.append((self._current, None))
            self._current = self._current.parent


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_code: bool
) -> int:
    if (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        return _EXCLUDED
    tag_role = (
        _ASIDE
        if tag in _BOILERPLATE_TAGS
        else {"article": _ARTICLE, "main": _MAIN}.get(tag, _PLAIN)
    )
    # Heading IDs repeat the heading text and classes in code are for syntax highlighting, so neither indicates a role.
    if not attributes or in_code or tag in HEADING_TAGS:
        return tag_role
    return max(
        tag_role,
        _infer_role_from_names(
            " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
        ),
    )


@lru_cache(maxsize=4096)
def _infer_role_from_names(names: str) -> int:
    non_modifier_names = [
        name for name in names.split() if not _MODIFIER_CLASS_PATTERN.search(name)
    ]
    words = {
        word.lower()
        for name in non_modifier_names
        for word in _HINT_WORDS.findall(name)
    }
    if words & _BOILERPLATE_HINTS:
        return _EXCLUDED if words & _DISCUSSION_HINTS else _ASIDE
    return (
        _MAIN
        if any(_CONTENT_NAMES.fullmatch(name.lower()) for name in non_modifier_names)
        else _PLAIN
    )


def _mark_content_regions(elements: list[Element]) -> bool:
    """Flag boilerplate and article elements and return whether an article was found. Parents must precede children."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.holds_headline |= element.name == "h1"
        element.holds_content |= element.role == _MAIN
        if element.role != _EXCLUDED:
            element.parent.words += element.words
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_content |= element.holds_content

    for element in descendants:
        # Some pages are wrapped entirely in a form, or in a layout container named after its sidebar.
        is_wrapper = (
            element.holds_headline or element.holds_content
        ) and 2 * element.words > root.words
        is_title = element.holds_headline and element.parent.role in (_MAIN, _ARTICLE)
        is_boilerplate = (
            element.role == _EXCLUDED
            or element.role == _ASIDE
            and not is_wrapper
            and not is_title
        )
        element.is_furniture = is_boilerplate or element.parent.is_furniture

    text_elements = (
        element for element in descendants if element.words and not element.is_furniture
    )
    content_elements = [
        element for element in text_elements if element.role in (_MAIN, _ARTICLE)
    ]
    max_words = max((element.words for element in content_elements), default=0)
    # Teasers also use article markup, so require the headline or at least a third of the largest element's word count.
    candidates = [
        element
        for element in content_elements
        if element.holds_headline or 3 * element.words >= max_words
    ]
    article = max(
        candidates,
        key=lambda element: (element.role, element.holds_headline, element.words),
        default=None,
    )
    if article is not None and article.names_body:
        siblings = [
            element for element in descendants if element.parent is article.parent
        ]
        body_indices = [
            i
            for i, element in enumerate(siblings)
            if element.names_body and element.words
        ]
        for element in siblings[body_indices[0] : body_indices[-1] + 1]:
            element.is_part = len(body_indices) > 1
    for element in descendants:
        element.in_article = (
            element is article or element.is_part or element.parent.in_article
        )
        is_comment = (
            element.name == "article"
            and element.parent.in_article
            and article.role == _ARTICLE
        )
        element.is_furniture |= (
            element.parent.is_furniture or is_comment and not element.holds_headline
        )
    return article is not None
