"""DataFrame transformations that build the digest from landed responses."""
