"""DataFrame transformations that compute business metrics from invoice lines."""
