"""Every ready-made job by name, for command-line use and tests."""

from __future__ import annotations

from lendlens.plans import full_study, models, preparation, profiles, reports, streams

JOBS = {
    "load_raw_tables": preparation.load_raw_tables,
    "read_csv_exports": preparation.read_csv_exports,
    "clean_libraries": preparation.clean_libraries,
    "clean_books": preparation.clean_books,
    "clean_customers": preparation.clean_customers,
    "checkout_dates": preparation.checkout_dates,
    "loan_facts": preparation.loan_facts,
    "loan_quarantine": preparation.loan_quarantine,
    "orphan_checkouts": preparation.orphan_checkouts,
    "duplicate_dimension_keys": preparation.duplicate_dimension_keys,
    "repeated_checkout_rows": preparation.repeated_checkout_rows,
    "raw_column_profile": preparation.raw_column_profile,
    "unparsed_values": preparation.unparsed_values,
    "entry_errors_by_library": preparation.entry_errors_by_library,
    "category_spelling_variants": preparation.category_spelling_variants,
    "approx_distinct_patrons_by_library": preparation.approx_distinct_patrons_by_library,
    "open_overdue_loans": preparation.open_overdue_loans,
    "pages_summary": profiles.pages_summary,
    "pages_boxplot_stats": profiles.pages_boxplot_stats,
    "pages_boxplot_outliers": profiles.pages_boxplot_outliers,
    "loan_duration_histogram": profiles.loan_duration_histogram,
    "loan_days_quantiles_by_pages": profiles.loan_days_quantiles_by_pages,
    "approx_loan_days_quantiles_by_pages": profiles.approx_loan_days_quantiles_by_pages,
    "late_by_pages": reports.late_by_pages,
    "top_late_titles": reports.top_late_titles,
    "late_by_occupation_pages": reports.late_by_occupation_pages,
    "late_by_education_pages": reports.late_by_education_pages,
    "home_area_summary": reports.home_area_summary,
    "late_by_education_area_pages": reports.late_by_education_area_pages,
    "late_by_category": reports.late_by_category,
    "category_rank": reports.category_rank,
    "late_by_area_pages": reports.late_by_area_pages,
    "late_by_education_occupation": reports.late_by_education_occupation,
    "late_by_postal_pair": reports.late_by_postal_pair,
    "late_by_publisher": reports.late_by_publisher,
    "late_by_author": reports.late_by_author,
    "late_by_gender": reports.late_by_gender,
    "late_by_birth_decade": reports.late_by_birth_decade,
    "late_by_library": reports.late_by_library,
    "late_by_checkout_month": reports.late_by_checkout_month,
    "late_by_library_month": reports.late_by_library_month,
    "late_same_postal_code": reports.late_same_postal_code,
    "late_rate_cube": reports.late_rate_cube,
    "customer_late_history": reports.customer_late_history,
    "book_late_history": reports.book_late_history,
    "train_test_split": models.train_test_split,
    "pages_logit_fit": models.pages_logit_fit,
    "education_logit_fit": models.education_logit_fit,
    "late_scores": models.late_scores,
    "roc_curves": models.roc_curves,
    "model_auc": models.model_auc,
    "best_thresholds": models.best_thresholds,
    "confusion_matrices": models.confusion_matrices,
    "model_comparison": models.model_comparison,
    "model_comparison_standard": models.model_comparison_standard,
    "education_segment_models": models.education_segment_models,
    "occupation_segment_models": models.occupation_segment_models,
    "combined_predictor_model": models.combined_predictor_model,
    "score_loans": models.score_loans,
    "loan_facts_stream": streams.loan_facts_stream,
    "late_by_pages_stream": streams.late_by_pages_stream,
    "late_by_library_stream": streams.late_by_library_stream,
    "late_by_checkout_hour": reports.late_by_checkout_hour,
    "peak_copies_out": reports.peak_copies_out,
    "page_based_loan_limits": reports.page_based_loan_limits,
    "return_partner_branches": reports.return_partner_branches,
    "late_factor_strength": reports.late_factor_strength,
    "late_model_backtest": models.late_model_backtest,
    "tidy_book_categories": preparation.tidy_book_categories,
    "late_return_study": full_study.late_return_study,
    "late_by_weekday": reports.late_by_weekday,
    "late_by_price_band": reports.late_by_price_band,
    "late_by_borrower_age": reports.late_by_borrower_age,
    "late_by_publication_decade": reports.late_by_publication_decade,
    "late_by_title_and_branch": reports.late_by_title_and_branch,
    "overdue_days_distribution": reports.overdue_days_distribution,
    "repeat_late_borrowers": reports.repeat_late_borrowers,
    "home_area_segment_models": models.home_area_segment_models,
    "recovered_loan_facts": preparation.recovered_loan_facts,
    "loan_history": reports.loan_history,
    "loan_return_curves": reports.loan_return_curves,
    "due_loan_risks": reports.due_loan_risks,
    "group_book_editions": preparation.group_book_editions,
    "publishable_loan_facts": preparation.publishable_loan_facts,
    "digital_edition_picks": reports.digital_edition_picks,
    "late_model_with_history": models.late_model_with_history,
}
