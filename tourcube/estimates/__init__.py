"""Statistical models, approximations and sampling."""
