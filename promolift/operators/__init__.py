"""DataFrame transforms of the promotion baseline pipeline and its reports."""
