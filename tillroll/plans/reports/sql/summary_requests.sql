{{summary_answers}}
