"""DataFrame-to-DataFrame transformations. Records are identified by ``rec_no``."""
