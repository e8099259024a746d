"""Sources and sinks: the capture index, domain lists, CDX exports, listings and archives."""
