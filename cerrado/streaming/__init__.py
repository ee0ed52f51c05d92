"""cerrado.streaming"""
