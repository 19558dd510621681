"""Heuristics for detecting boilerplate from a page's own markup.

Comparing pages detects constant content. It cannot distinguish the article from ads or comments that also change
on every page, and it does not work for hosts with a single page. These heuristics cover those cases.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

# Standard HTML tags and ARIA roles for elements outside the main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Words in class names and ids. Strong words indicate boilerplate in any class name, weak words do so only if the
# name has no unlisted words, and neutral words are ignored.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments footer masthead modal nav navbar navigation "
    "newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar widget".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "banner comment consent cookie cookies foot header menu notice related replies reply share sharing side social "
    "sponsor".split()
)
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content entry form global "
    "icons inner item left link links list main media page panel policy post posts primary reader right section site "
    "slot stories text thread top user wrap wrapper".split()
)

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Modifier classes such as "has-comments" or "tag-social" describe a property of an element, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"^(?:category|has|no|tag|with)[-_]|[-_](?:closed|enabled|open)$"
)

COPYRIGHT_SIGN = "©"

# Matches a comment section title in English, German, French or Spanish, with an optional comment count.
COMMENTS_TITLE_PATTERN = re.compile(
    r"(\d+ )?(?:comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)


def find_boilerplate_words(classes: Sequence[str], element_id: str) -> set[str]:
    """Return the boilerplate words in an element's classes and id. Ids must match fully, as they may derive from headings."""
    matches = set()
    for name in (
        name for name in (*classes, element_id) if not _QUALIFIER_PATTERN.search(name)
    ):
        words = {
            word.lower() for word in NAME_WORD_PATTERN.findall(name)
        } - _NEUTRAL_WORDS
        if all(
            word in _STRONG_BOILERPLATE_WORDS or word in _WEAK_BOILERPLATE_WORDS
            for word in words
        ):
            matches |= words
        elif name != element_id:
            matches |= words & _STRONG_BOILERPLATE_WORDS
    return matches
