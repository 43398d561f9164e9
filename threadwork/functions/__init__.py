"""Column helpers and key assignment shared by the operators."""
