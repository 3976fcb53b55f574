"""HTML tags, attribute names and captions that commonly identify article content and boilerplate."""

import re

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and words in class names, ids and roles, that indicate boilerplate.
# The stems are specific enough to match as substrings of longer words.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """alert byline complementary contentinfo dialog discussion foot legal login meta modal nav notice pager
    recommended replies reply respond responses search share sharing side signup tags""".split()
)
_BOILERPLATE_STEMS = re.compile(
    "banner|breadcrumb|comment(?!ar)|consent|cookie|copyright|disclaimer|footer|header|masthead|menu|navbar|"
    "navigation|newsletter|pagination|popup|related|sidebar|social|subscribe|teaser|toolbar|topbar|widget"
)
_ADVERT_WORD = re.compile("^ads?$|^adsby|advert|promo|sponsor")
# Tags and words that indicate article content.
ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Captions above adverts, reader comments and related links, in English, French, German and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"[\d\W]*(?:advertisements?|sponsored(?: content| links)?|publicité|anzeige|werbung|publicidad"
    r"|(?:reader )?comments?|replies|leave a (?:comment|reply)|commentaires?|kommentare?|comentarios?"
    r"|(?:related|more|popular) (?:articles|posts|stories)|share this(?: \w+)?)[\d\W]*",
    re.IGNORECASE,
)
# Class names such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def split_name_words(names: str) -> list[str]:
    """Split names such as ``siteHeader`` or ``site-header`` into lowercase words, ignoring modifier classes."""
    return (
        [word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))]
        if names
        else []
    )


def has_advert_name(names: str) -> bool:
    """Return whether any class name, id or role indicates an advert."""
    return any(map(_ADVERT_WORD.search, split_name_words(names)))


def has_boilerplate_name(names: str) -> bool:
    """Return whether any class name, id or role indicates boilerplate, including adverts."""
    words = split_name_words(names)
    return any(
        word in _BOILERPLATE_WORDS
        or _BOILERPLATE_STEMS.search(word)
        or _ADVERT_WORD.search(word)
        for word in words
    )


def has_article_name(names: str) -> bool:
    """Return whether any class name, id or role indicates an article or its body."""
    return not _ARTICLE_WORDS.isdisjoint(split_name_words(names))


def is_boilerplate_caption(caption: str) -> bool:
    """Return whether the entire text is a boilerplate caption such as "Advertisement" or "3 comments"."""
    return _BOILERPLATE_CAPTION.fullmatch(caption) is not None
