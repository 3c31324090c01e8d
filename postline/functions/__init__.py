"""Column expressions shared by the operators: post fields, text and time."""

from postline.functions import posts, text, time

__all__ = ["posts", "text", "time"]
