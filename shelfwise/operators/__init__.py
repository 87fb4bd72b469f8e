"""DataFrame operators: capture choice, HTML extraction, search hits, images and ordered look-back."""
