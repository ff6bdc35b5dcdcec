"""The item fact table and other item analytics derived from properties and events."""
