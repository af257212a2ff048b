"""URL helpers as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site origins of the saved sources (defaults of the operators' ``origin`` options).
REGISTRY_ORIGIN = "https://www.orgindex.test"
DIRECTORY_ORIGIN = "https://www.citypages.test"
VENDOR_ORIGIN = "https://www.vendorgrid.test"
PROFILE_PREFIX = "https://www.proflink.test/in/"
PROFILE_HOST = "proflink.test"
SEARCH_ORIGIN = "https://www.findit.test"


def prefix_if_rooted(href: Column, origin: str = REGISTRY_ORIGIN) -> Column:
    """Registry rule: prefix the origin only when the href starts with ``/``."""
    return F.when(F.startswith(href, F.lit("/")), F.concat(F.lit(origin), href)).otherwise(href)


def resolve_against_origin(href: Column, origin: str = DIRECTORY_ORIGIN) -> Column:
    """Directory rule: keep ``http…`` hrefs; ``//host/x`` gets ``https:``; ``/x``
    gets the origin; a bare path gets the origin and ``/``; ``''`` stays ``''``."""
    href = F.coalesce(href, F.lit(""))
    return (
        F.when(F.startswith(href, F.lit("http")), href)
        .when(href == F.lit(""), F.lit(""))
        .when(F.startswith(href, F.lit("//")), F.concat(F.lit("https:"), href))
        .when(F.startswith(href, F.lit("/")), F.concat(F.lit(origin), href))
        .otherwise(F.concat(F.lit(origin + "/"), href))
    )


def link_host(href: Column) -> Column:
    """Lower-cased host of an ``http(s)://`` link with a leading ``www.`` removed."""
    return F.nullif(
        F.regexp_extract(F.lower(href), r"^https?://(?:www\.)?([a-z0-9.\-]+)", 1), F.lit("")
    )


def acceptable_host(host: Column, max_len: int = 50) -> Column:
    """Host contains a dot, is short enough, and is not a ``.gov`` / ``.edu`` host."""
    return (
        F.contains(host, F.lit("."))
        & (F.length(host) <= max_len)
        & ~F.endswith(host, F.lit(".gov"))
        & ~F.endswith(host, F.lit(".edu"))
    )


def percent_decode(value: Column) -> Column:
    """Percent-decode keeping ``+`` as ``+``; NULL when the value does not decode."""
    protected = F.replace(value, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(protected)


def redirect_target(href: Column, param: str = "secure%5Burl%5D") -> Column:
    """Decoded value of the redirect parameter (up to the next ``&``), NULL if absent."""
    raw = F.regexp_extract(href, param.replace("[", r"\[").replace("]", r"\]") + "=([^&]+)", 1)
    return percent_decode(F.nullif(raw, F.lit("")))


def unwrap_redirect(href: Column, host: str = PROFILE_HOST, repair: bool = False) -> Column:
    """Keep an href that names ``host``; otherwise decode its redirect parameter.

    By default an href that mentions the host anywhere (even inside an encoded
    redirect) is kept as it is; with ``repair`` the redirect is unwrapped first.
    """
    target = redirect_target(href)
    if repair:
        return F.coalesce(target, F.when(F.contains(href, F.lit(host)), href))
    return F.when(F.contains(href, F.lit(host)), href).otherwise(target)


PROFILE_SLUG = r"[a-zA-Z0-9-]+"


def canonical_profile_url(url: Column, prefix: str = PROFILE_PREFIX) -> Column:
    """``prefix + slug + '/'`` for a link that starts with the exact profile prefix."""
    pattern = "^" + prefix.replace(".", r"\.") + "(" + PROFILE_SLUG + ")"
    slug = F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.concat(F.lit(prefix), slug, F.lit("/"))
