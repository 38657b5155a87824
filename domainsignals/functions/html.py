"""Regular-expression extraction of tags and attributes from landing pages.

Pages are read lower-cased with ``<!-- ... -->`` comments removed. Tags are extracted
first and attributes second; attribute values may be double-, single- or un-quoted and
attributes may come in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""


_ATTRIBUTE = rf"""[^\s"'<>/=]+(?:{_VALUE})?"""
# The rest of a tag: a > inside a quoted value does not end it, a lone quote is an ordinary character.
_TO_END = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>"""


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_text(html) -> Column:
    """Lower-cased HTML with every complete ``<!-- ... -->`` comment removed."""
    return F.regexp_replace(F.lower(_as_col(html)), r"(?s)<!--.*?-->", "")


def tags(text, name: str) -> Column:
    """Every opening ``<name ...>`` tag, in text order."""
    return F.regexp_extract_all(_as_col(text), F.lit(rf"<{name}(?=[\s/>]){_TO_END}"), 0)


def any_tags(text) -> Column:
    """Every opening tag of any element, in text order."""
    return F.regexp_extract_all(_as_col(text), F.lit(r"<[a-z][a-z0-9-]*(?=[\s/>])" + _TO_END), 0)


def tag_name(tag: Column) -> Column:
    return F.regexp_extract(tag, r"^<([a-z][a-z0-9-]*)", 1)


def _attributes(tag: Column) -> Column:
    """Every ``name=value`` of a tag in order; what stands inside a quoted value is not one."""
    rest = F.regexp_replace(tag, r"^<[a-z][a-z0-9-]*", "")
    return F.filter(F.regexp_extract_all(rest, F.lit(_ATTRIBUTE), 0), lambda m: m.rlike(r"^[^\s\"'<>/=]+\s*="))


def _name(attribute: Column) -> Column:
    return F.regexp_extract(attribute, r"^[^\s\"'<>/=]+", 0)


def _url(attribute: Column) -> Column:
    return F.concat(*[F.regexp_extract(attribute, rf"^[^\s\"'<>/=]+{_VALUE}", i) for i in (1, 2, 3)])


def has_attr(tag: Column, name: str) -> Column:
    return F.exists(_attributes(tag), lambda m: _name(m) == name)


def attr_value(tag: Column, name: str) -> Column:
    """Value of the first ``name=`` attribute of a tag; NULL when it has none."""
    return _url(F.get(F.filter(_attributes(tag), lambda m: _name(m) == name), F.lit(0)))


def attrs(tag: Column, names: tuple[str, ...]) -> Column:
    """All ``(attr, url)`` occurrences of the named attributes in a tag, in order."""
    return F.transform(F.filter(_attributes(tag), lambda m: _name(m).isin(*names)),
                       lambda m: F.struct(_name(m).alias("attr"), _url(m).alias("url")))


def url_host(url: Column) -> Column:
    """Host of a network-path URL (``//host``, optionally after ``http:``/``https:``)."""
    return F.when(url.rlike(r"^(?:https?:)?//"), F.regexp_extract(url, r"^(?:https?:)?//([^/:?#]*)", 1))


def is_external(url: Column, reg_domain: Column) -> Column:
    """Whether a URL leaves the site: it names a host that is neither ``reg_domain`` nor
    below it. Relative URLs are internal; with no registered domain any host is external."""
    host = url_host(url)
    inside = (host == reg_domain) | host.endswith(F.concat(F.lit("."), reg_domain))
    return F.when(host.isNull(), F.lit(False)).when(reg_domain.isNull(), F.lit(True)).otherwise(~inside)
