"""Customer analytics: value, retention, identity resolution and failed payments."""
