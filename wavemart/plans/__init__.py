"""The jobs of the health survey.

A job takes a session and a data folder and returns a DataFrame. Jobs that store something also
take ``out``, the folder to store it in; without it they use a new one in the shared folder.
"""
