"""DataFrame-to-DataFrame operators over decoded captures and lookups."""
