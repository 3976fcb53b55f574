"""Sources and sinks: file formats, country datasets, document collections and keyed tables."""
