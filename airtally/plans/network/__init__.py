"""Network usage analytics: load, traffic mix, sessions and mobility."""
