"""Address, service and endpoint expressions for network findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted IPv4 with four octets 0-255 and no leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# Networks treated as internal ("private" in Python 3.13's ipaddress module), as (network, prefix length).
PRIVATE_NETWORKS = [
    ("0.0.0.0", 8),
    ("10.0.0.0", 8),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
    ("172.16.0.0", 12),
    ("192.0.0.0", 24),
    ("192.0.2.0", 24),
    ("192.168.0.0", 16),
    ("198.18.0.0", 15),
    ("198.51.100.0", 24),
    ("203.0.113.0", 24),
    ("240.0.0.0", 4),
]
# Addresses inside 192.0.0.0/24 that are nevertheless public.
PUBLIC_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]

# Web service names that are reported together.
WEB_SERVICES = ["HTTP", "HTTPS"]
WEB_SERVICE_LABEL = "HTTP(S)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ip_number(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def ipv4_to_long(address: Column | str) -> Column:
    """The address as a 32-bit number, or null when it is not a valid dotted IPv4 address."""
    a = _c(address)
    octets = F.split(a, r"\.")
    number = (
        F.get(octets, 0).cast("long") * F.lit(16777216)
        + F.get(octets, 1).cast("long") * F.lit(65536)
        + F.get(octets, 2).cast("long") * F.lit(256)
        + F.get(octets, 3).cast("long")
    )
    return F.when(a.rlike(IPV4_PATTERN), number)


def asset_type(address: Column | str) -> Column:
    """``INT`` for internal IPv4 addresses, ``EXT`` for other IPv4, ``UNKNOWN`` for anything else."""
    n = ipv4_to_long(address)
    inside = None
    for net, bits in PRIVATE_NETWORKS:
        lo = _ip_number(net)
        hi = lo + (1 << (32 - bits)) - 1
        term = n.between(F.lit(lo), F.lit(hi))
        inside = term if inside is None else inside | term
    public = n.isin([_ip_number(x) for x in PUBLIC_EXCEPTIONS])
    return F.when(n.isNull(), "UNKNOWN").when(inside & ~public, "INT").otherwise("EXT")


def normalize_service(service: Column | str) -> Column:
    """Exactly ``HTTP`` or ``HTTPS`` becomes ``HTTP(S)``; other names are kept."""
    s = _c(service)
    return F.when(s.isin(WEB_SERVICES), F.lit(WEB_SERVICE_LABEL)).otherwise(s)


def prefix_title(service: Column | str, title: Column | str) -> Column:
    """``service - title`` unless the service is missing, empty or ``'``, or the title already contains it."""
    s, t = _c(service), _c(title)
    keep = s.isNull() | (s == "") | (s == "'") | F.coalesce(F.contains(t, s), F.lit(False))
    return F.when(keep, t).otherwise(F.concat(s, F.lit(" - "), t))


def endpoint_label(host: Column | str, port: Column | str, protocol: Column | str) -> Column:
    """``host:port (protocol)``; the bare host when there is no port (host-level tests)."""
    h, p, pr = _c(host), _c(port), _c(protocol)
    return F.when(p.isNull(), h).otherwise(
        F.concat(h, F.lit(":"), p.cast("string"), F.lit(" ("), F.coalesce(pr, F.lit("")), F.lit(")"))
    )
