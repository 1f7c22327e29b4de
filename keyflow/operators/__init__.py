"""DataFrame-to-DataFrame operators.  Stateless ones serve tables and streams alike."""
