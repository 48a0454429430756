"""Graph algorithms for access logs: page links, referer chains and identity resolution."""
