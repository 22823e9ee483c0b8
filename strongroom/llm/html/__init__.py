"""Extract the main text of web pages by classifying blocks with a conditional random field."""
