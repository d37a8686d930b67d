"""Poster extraction from fetched movie pages.

The poster is the first ``img`` element lying inside an element whose
class attribute holds both ``image_content`` and ``backdrop``; its
``data-src`` is the poster path.  HTML is read leniently: tag and attribute
names ignore case, either quote style works, and unclosed elements stay
open until an enclosing element closes.

HTML nesting cannot be expressed with Spark's string functions, so the
parse runs in a vectorised pandas UDF (Arrow batches), and only pages that
mention ``data-src`` and both class names reach it; every other page is
decided in the JVM.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python steps of this module run on executors that may not have the package
# installed, so its functions are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSTER_CLASSES = frozenset({"image_content", "backdrop"})

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
)


class _PosterFinder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.inside = 0
        self.done = False
        self.path: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "img":
            if self.inside:
                self.done = True
                for name, value in attrs:
                    if name == "data-src":
                        self.path = value or ""
                        break
            return
        if tag in VOID_ELEMENTS:
            return
        classes = ""
        for name, value in attrs:
            if name == "class":
                classes = value or ""
                break
        poster_box = POSTER_CLASSES <= set(classes.split())
        self.open.append((tag, poster_box))
        self.inside += poster_box

    def handle_endtag(self, tag):
        if self.done:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                for _, poster_box in self.open[depth:]:
                    self.inside -= poster_box
                del self.open[depth:]
                return


def poster_path(html: str | None) -> str | None:
    """``data-src`` of the page's poster image, or None."""
    if html is None:
        return None
    finder = _PosterFinder()
    try:
        finder.feed(html)
        finder.close()
    except Exception:
        return finder.path
    return finder.path


@F.pandas_udf(T.StringType())
def _poster_path_udf(pages: pd.Series) -> pd.Series:
    return pages.map(poster_path)


def poster_path_col(html: Column) -> Column:
    """Poster path of a page, NULL when it has none."""
    lowered = F.lower(html)
    candidate = lowered.contains("data-src") & lowered.contains("image_content") & lowered.contains("backdrop")
    return _poster_path_udf(F.when(candidate, html))
