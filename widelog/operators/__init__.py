"""DataFrame -> DataFrame operators; they serve batch and (where stateless) streaming input alike."""
