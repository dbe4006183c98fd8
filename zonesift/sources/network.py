"""What tasks do on the network: download one file, or ask about one name or address."""

import codecs
import ipaddress
import json
import posixpath
import re
import socket
import ssl
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener, urlopen

from zonesift.sources.files import arrow_path, atomic_output

# While a file of this name is in the landing folder, transfers break off and no new ones start.
STOP_FILE = "_STOP"
BLOCK_BYTES = 8 * 1024 * 1024

ROOT_WHOIS_SERVER = "whois.iana.org"
# Suspect hosts may be hostile, so no more than this of a reply is held, and a page that never ends is left in time.
MAX_REPLY_BYTES = 16 * 1024 * 1024
MAX_PAGE_SECONDS = 120

# Columns of a location, and their keys in the JSON answer of a location service.
_LOCATION_KEYS = {
    "country": "country_name",
    "country_code": "country_code",
    "region_name": "region",
    "city": "city",
    "latitude": "latitude",
    "longitude": "longitude",
    "time_zone": "timezone",
    "org": "org",
    "asn": "asn",
}


@dataclass(frozen=True)
class WebAccess:
    """Opens http and https URLs. ``headers`` can carry whatever cookie an archive wants for its terms of use."""

    headers: Mapping[str, str] = field(default_factory=dict)
    timeout: float = 30

    def __call__(self, url: str) -> BinaryIO:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"Not a web URL: {url}")
        return urlopen(Request(url, headers=dict(self.headers)), timeout=self.timeout)


@dataclass(frozen=True)
class Downloader:
    """Fetches files with ``open_url``, making up to ``attempts`` tries with a pause that doubles between them."""

    open_url: Callable[[str], BinaryIO] = field(default_factory=WebAccess)
    attempts: int = 3
    first_pause: float = 1
    connections: int | None = None

    def fetch(self, url: str, destination: str, run_token: str) -> dict:
        """Download one file unless it is there already; the ``status``, and the ``bytes`` or the ``error``."""
        file_system, path = arrow_path(destination)
        if (landed := file_system.get_file_info(path)).is_file:
            return {"status": "present", "bytes": landed.size}

        def heed_stop() -> None:
            if file_system.get_file_info(
                f"{posixpath.dirname(path)}/{STOP_FILE}"
            ).is_file:
                raise InterruptedError

        def transfer() -> int:
            size = 0
            with (
                self.open_url(url) as source,
                atomic_output(file_system, path, run_token) as target,
            ):
                while block := source.read(BLOCK_BYTES):
                    size += target.write(block)
                    heed_stop()
                announced = getattr(source, "headers", {}).get("Content-Length")
                if announced is not None and int(announced) != size:
                    raise ConnectionError(f"received {size} of {announced} bytes")
            return size

        failure = None
        for attempt in range(self.attempts):
            time.sleep(self.first_pause * 2 ** (attempt - 1) if attempt else 0)
            try:
                heed_stop()
                return {"status": "downloaded", "bytes": transfer()}
            except InterruptedError:
                return {"status": "stopped"}
            except (OSError, HTTPException, ValueError) as error:
                failure = f"{type(error).__name__}: {error}"
                if _is_non_retryable(error):
                    break
        return {"status": "failed", "error": failure}


def _is_non_retryable(error: Exception) -> bool:
    """Whether trying again is pointless: a bad URL, or a refusal other than a time-out or a request to slow down."""
    if isinstance(error, HTTPError):
        return error.code < 500 and error.code not in (408, 429)
    return isinstance(error, ValueError | FileNotFoundError)


@dataclass(frozen=True)
class Network:
    """Lookups, each of which returns columns of an observation log or raises.

    ``location_url`` is the URL of a location service, with ``{ip}`` in it.
    """

    timeout: float = 5
    location_url: str | None = None

    def addresses(self, name: str) -> list[str]:
        """The IPv4 and IPv6 addresses that the system's resolver gives."""
        return sorted({address[0] for *_, address in socket.getaddrinfo(name, None)})

    def registration(self, domain: str) -> dict:
        """The WHOIS record of a registered domain, from the server of its top-level domain."""
        servers = _fields(
            self._whois(ROOT_WHOIS_SERVER, domain.rpartition(".")[2]), "whois"
        )
        if not servers:
            raise LookupError("no WHOIS server")
        return parse_whois(self._whois(servers[0], domain))

    def certificate(self, name: str) -> dict:
        """The certificate that the name presents on port 443, if it is valid for the name."""
        with (
            socket.create_connection(
                (self.public_address(name), 443), self.timeout
            ) as connection,
            ssl.create_default_context().wrap_socket(
                connection, server_hostname=name
            ) as secured,
        ):
            return parse_certificate(secured.getpeercert())

    def page(self, url: str) -> dict:
        """The response to a GET, whatever its status, after following redirects."""
        redirects = _PublicHostRedirectHandler(self)
        self.public_address(urlsplit(url).hostname)
        try:
            response = build_opener(redirects).open(url, timeout=self.timeout)
        except HTTPError as refusal:
            response = refusal
        with response:
            return {
                "status_code": response.status,
                "headers": list(response.headers.items()),
                "history": redirects.history,
                "final_url": response.url,
                **_read_page(response),
            }

    def location(self, ip: str) -> dict:
        """Where the location service places an address."""
        if not self.location_url:
            raise LookupError("no location service is configured")
        with urlopen(self.location_url.format(ip=ip), timeout=self.timeout) as response:
            answer = json.loads(_read_text(response))
        return {column: answer.get(key) for column, key in _LOCATION_KEYS.items()}

    def _whois(self, server: str, question: str) -> str:
        with socket.create_connection((server, 43), self.timeout) as connection:
            connection.sendall(question.encode("idna") + b"\r\n")
            return _read_text(connection.makefile("rb"))

    def public_address(self, name: str) -> str:
        """An address of the name. A suspect must not be able to point a probe at the cluster's own network."""
        addresses = self.addresses(name)
        if not all(ipaddress.ip_address(address).is_global for address in addresses):
            raise PermissionError("not probed: the name has a non-public address")
        return min(addresses, key=lambda address: ":" in address)


class _PublicHostRedirectHandler(HTTPRedirectHandler):
    """Notes each redirect, and follows it only to a public host."""

    def __init__(self, network: Network):
        self._network = network
        self.history: list[tuple[str, int]] = []

    def redirect_request(self, request, response, code, message, headers, new_url):
        self._network.public_address(urlsplit(new_url).hostname)
        self.history.append((request.full_url, code))
        return super().redirect_request(
            request, response, code, message, headers, new_url
        )


def _read_page(stream: BinaryIO) -> dict:
    """The ``body`` of a page. Of a very large one that is its beginning and its title, beside ``omitted_chars``."""
    deadline = time.monotonic() + MAX_PAGE_SECONDS
    blocks = codecs.iterdecode(
        iter(lambda: stream.read(MAX_REPLY_BYTES), b""), "utf-8", "replace"
    )
    body = recent = next(blocks, "")
    length = len(body)
    for block in blocks:
        length += len(block)
        # All that is held on to is the text from the title tag on, or else the few characters that may begin that tag.
        before, tag, after = (recent + block).partition("<title>")
        recent = tag + after[:MAX_REPLY_BYTES] if tag else before[-len("<title>") :]
        if time.monotonic() > deadline:
            break
    if length == len(body):
        return {"body": body}
    if recent.startswith("<title>"):
        body = body.partition("<title>")[0] + "".join(recent.partition("</title>")[:2])
    return {"body": body, "omitted_chars": length - len(body)}


def _read_text(stream) -> str:
    reply = stream.read(MAX_REPLY_BYTES + 1)
    if len(reply) > MAX_REPLY_BYTES:
        raise ValueError("the reply is too large")
    return reply.decode(errors="replace")


def _fields(record: str, labels: str) -> list[str]:
    return re.findall(rf"(?im)^[ \t]*(?:{labels}):[ \t]*(\S.*?)[ \t\r]*$", record)


def parse_whois(record: str) -> dict:
    """The columns of a lookup, from a record of ``Label: value`` lines."""

    def times(labels: str) -> list[datetime]:
        found = []
        for text in _fields(record, labels):
            with suppress(ValueError):
                moment = datetime.fromisoformat(text)
                found.append(
                    moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
                )
        return found

    facts = {
        "registrar": next(iter(_fields(record, "Registrar")), None),
        "creation_date": times("Creation Date|Created"),
        "expiration_date": next(
            iter(times("Registry Expiry Date|Expiry Date|Expiration Date")), None
        ),
        "updated_date": next(iter(times("Updated Date|Changed")), None),
        "name_servers": _fields(record, "Name Server|Nserver"),
    }
    if not any(facts.values()):
        raise LookupError("no match")
    return facts


def parse_certificate(peer: dict) -> dict:
    """The columns of a certificate probe, from a certificate as the ``ssl`` module decodes it."""
    keys = {
        "subject": "subject",
        "issuer": "issuer",
        "cert_version": "version",
        "serial_number": "serialNumber",
        "not_before": "notBefore",
        "not_after": "notAfter",
        "san": "subjectAltName",
    }
    return {column: peer.get(key) for column, key in keys.items()}
