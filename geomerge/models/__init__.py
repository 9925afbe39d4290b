"""Models trained on the logs, used to plan loads and tune their settings."""
