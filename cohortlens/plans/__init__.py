"""Study pipeline stages, implemented as DataFrame transformations and composed by `network.Network`."""
