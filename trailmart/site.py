"""Configuration for the website whose logs are analysed."""

from dataclasses import dataclass
from urllib.parse import urlsplit


@dataclass(frozen=True)
class Site:
    """A site's origin (scheme and host), home page and three checkout funnel pages."""

    origin: str = "https://www.portal.example"
    home_page: str = "/"
    cart_page: str = "/shop/cart"
    checkout_page: str = "/shop/checkout"
    order_page: str = "/shop/done"

    @property
    def host(self) -> str | None:
        """The lower-cased host name of the origin."""
        return urlsplit(self.origin).hostname


DEFAULT_SITE = Site()
